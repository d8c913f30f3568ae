-- uses: z_panel, valid_quotes
WITH scored AS (
    SELECT
        quote_id, q.ticker, quoted_at, year AS statement_year,
        1.2e0 * x1 + 1.4e0 * x2 + 3.3e0 * x3
            + 0.6e0 * if(total_liabilities = 0, 0, q.market_cap / total_liabilities) + x5 AS quoted_z,
        CASE WHEN quoted_z > 2.99e0 THEN 'Safe' WHEN quoted_z > 1.81e0 THEN 'Grey' ELSE 'Distress' END AS to_zone
    FROM valid_quotes AS q JOIN z_panel AS z ON q.ticker = z.ticker AND year < year(quoted_at)
    QUALIFY year = max(year) OVER (PARTITION BY quote_id)
)
SELECT
    quote_id, ticker, quoted_at, statement_year, quoted_z AS z_score,
    lag(to_zone) OVER (PARTITION BY ticker ORDER BY quoted_at, quote_id) AS from_zone, to_zone
FROM scored
QUALIFY from_zone <> to_zone
