-- uses: shock_draws
WITH supplied_shocks AS (FROM shock_draws), steps AS (
    SELECT ticker, scenario, (sim_id // 1000 + 1) * 1000 AS n_draws, count(*) FILTER (stressed_z <= 1.81e0) AS hits
    FROM ({{supplied_values}})
    GROUP BY ALL
), estimates AS (
    SELECT
        ticker, scenario, n_draws,
        (sum(hits) OVER (PARTITION BY ticker, scenario ORDER BY n_draws))::INTEGER AS n_distress,
        n_distress / n_draws AS distress_share
    FROM steps
)
FROM estimates
WHERE distress_share * (1 - distress_share) / n_draws <= 0.000025e0 OR n_draws = 10000
QUALIFY n_draws = min(n_draws) OVER (PARTITION BY ticker, scenario)
