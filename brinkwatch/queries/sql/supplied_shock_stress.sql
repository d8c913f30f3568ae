-- uses: supplied_values
SELECT
    ticker, scenario, year, z_score AS baseline_z, distress_probability AS baseline_prob,
    quantile_cont(stressed_z, 0.5e0) AS median_z,
    quantile_cont(stressed_z, 0.05e0) AS p5_z,
    quantile_cont(stressed_z, 0.01e0) AS p1_z,
    CASE WHEN median_z > 2.99e0 THEN 'Safe' WHEN median_z > 1.81e0 THEN 'Grey' ELSE 'Distress' END AS zone,
    median_z - z_score AS z_change
FROM supplied_values
GROUP BY ticker, scenario, year, z_score, distress_probability
