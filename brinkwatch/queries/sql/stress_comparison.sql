-- uses: supplied_shock_stress
SELECT
    ticker, company_name, display_order, baseline_z,
    max(median_z) FILTER (scenario = 'Recession') AS recession_z,
    max(median_z) FILTER (scenario = 'Rate Shock') AS rate_shock_z,
    max(median_z) FILTER (scenario = 'Sector Crisis') AS sector_crisis_z,
    max(median_z) FILTER (scenario = 'Port Closure') AS port_closure_z
FROM supplied_shock_stress JOIN companies USING (ticker)
GROUP BY ALL
