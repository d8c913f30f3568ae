WITH supplied_shocks AS (
    SELECT scenario, revenue_mean AS revenue_shock, cost_mean AS cost_shock, asset_mean AS asset_shock FROM scenarios
)
SELECT
    ticker, scenario, year, z_score AS baseline_z,
    stressed_revenue, stressed_ebit, stressed_assets, stressed_working_capital, stressed_z,
    CASE WHEN stressed_z > 2.99e0 THEN 'Safe' WHEN stressed_z > 1.81e0 THEN 'Grey' ELSE 'Distress' END AS stressed_zone
FROM ({{supplied_values}})
