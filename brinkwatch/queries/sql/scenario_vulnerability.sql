-- uses: supplied_shock_stress
SELECT
    scenario, description,
    row_number() OVER (PARTITION BY scenario ORDER BY round(z_change, 9), ticker) AS vulnerability_rank,
    ticker, baseline_z, median_z, z_change, zone
FROM supplied_shock_stress LEFT JOIN scenarios USING (scenario)
