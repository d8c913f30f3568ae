-- uses: sectors
WITH kept AS (
    FROM income_statement JOIN balance_sheet USING (ticker, year) WHERE revenue > 0 AND ebit > 0 AND total_assets > 0
), shocks AS (
    SELECT
        later.ticker, later.year,
        later.revenue / earlier.revenue - 1 AS r,
        1 - (later.ebit / earlier.ebit) / (1 + r) AS c,
        later.total_assets / earlier.total_assets - 1 AS a
    FROM kept AS later JOIN kept AS earlier ON later.ticker = earlier.ticker AND later.year = earlier.year + 1
)
SELECT
    sector, year, count(*) AS n_pairs,
    avg(r) AS revenue_mean, stddev_samp(r) AS revenue_std,
    avg(c) AS cost_mean, stddev_samp(c) AS cost_std,
    avg(a) AS asset_mean, stddev_samp(a) AS asset_std
FROM shocks JOIN sectors USING (ticker)
GROUP BY sector, year
