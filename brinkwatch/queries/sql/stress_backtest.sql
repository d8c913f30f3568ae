-- uses: z_panel
WITH shocks AS (FROM supplied_shocks), exposed AS (
    SELECT earlier.*, later.z_score AS real_z, later.zone = 'Distress' AND earlier.zone <> 'Distress' AS falls
    FROM z_panel AS earlier JOIN z_panel AS later ON later.ticker = earlier.ticker AND later.year = earlier.year + 1
), pairs AS (
    SELECT scenario, ticker, year, real_z, falls, quantile_cont(stressed_z, [0.5e0, 0.05e0, 0.01e0]) AS quantiles
    FROM ({{stressed_values}}) GROUP BY ALL
)
SELECT
    scenario, year,
    count(*) AS n_pairs,
    count(*) FILTER (real_z < quantiles[1] - 1e-9) AS n_below_median,
    count(*) FILTER (real_z < quantiles[2] - 1e-9) AS n_below_p5,
    count(*) FILTER (real_z < quantiles[3] - 1e-9) AS n_below_p1,
    count(*) FILTER (falls) AS n_new_distress,
    count(*) FILTER (falls AND quantiles[3] > 1.81e0) AS n_unforeseen
FROM pairs
GROUP BY scenario, year
