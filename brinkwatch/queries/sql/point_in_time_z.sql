-- uses: z_panel, valid_quotes
WITH rescored AS (
    SELECT
        z.ticker, year, quoted_at, q.market_cap, z_score AS stored_z, zone AS stored_zone,
        1.2e0 * x1 + 1.4e0 * x2 + 3.3e0 * x3
            + 0.6e0 * if(total_liabilities = 0, 0 * q.market_cap, q.market_cap / total_liabilities) + x5 AS quoted_z
    FROM z_panel AS z LEFT JOIN valid_quotes AS q ON q.ticker = z.ticker AND year(quoted_at) <= year
    QUALIFY row_number() OVER (PARTITION BY z.ticker, year ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT
    ticker, year, quoted_at, market_cap, quoted_z AS z_score,
    CASE WHEN quoted_z > 2.99e0 THEN 'Safe' WHEN quoted_z > 1.81e0 THEN 'Grey'
         WHEN quoted_z IS NOT NULL THEN 'Distress' END AS zone,
    stored_z, stored_zone
FROM rescored
