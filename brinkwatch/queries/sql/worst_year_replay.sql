-- uses: z_panel, sectors, historical_shock_estimates
WITH exposed AS (
    FROM z_panel QUALIFY year = max(year) OVER (PARTITION BY ticker)
), shocks AS (
    SELECT
        sector, year AS replayed_year, n_pairs,
        revenue_mean AS revenue_shock, cost_mean AS cost_shock, asset_mean AS asset_shock
    FROM historical_shock_estimates
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY revenue_mean, year) = 1
)
SELECT
    ticker, sector, replayed_year, n_pairs, exposed.year, exposed.z_score AS baseline_z,
    stressed_revenue, stressed_ebit, stressed_assets, stressed_working_capital, stressed_z,
    CASE WHEN stressed_z > 2.99e0 THEN 'Safe' WHEN stressed_z > 1.81e0 THEN 'Grey'
         WHEN stressed_z <= 1.81e0 THEN 'Distress' END AS stressed_zone
FROM exposed JOIN sectors USING (ticker) LEFT JOIN ({{stressed_values}}) USING (ticker, sector)
