-- uses: supplied_values
WITH tolls AS (
    SELECT
        shock_id, supplied_shocks.scenario,
        count(ticker) AS n_distress,
        count(*) FILTER (z_score > 1.81e0) AS n_newly_distress,
        coalesce(sum(total_liabilities), 0) AS distress_liabilities
    FROM supplied_shocks LEFT JOIN (FROM supplied_values WHERE stressed_z <= 1.81e0) USING (shock_id)
    GROUP BY ALL
)
SELECT
    *,
    count(*) OVER (PARTITION BY scenario ORDER BY n_distress DESC) / count(*) OVER (PARTITION BY scenario) AS exceedance
FROM tolls
