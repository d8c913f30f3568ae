-- uses: z_panel
SELECT
    ticker, year, z_score, zone, target_z,
    gap * total_assets / 1.2e0 AS extra_working_capital,
    gap * total_assets / 1.4e0 AS extra_retained_earnings,
    gap * total_assets / 3.3e0 AS extra_ebit,
    gap * total_assets AS extra_revenue,
    CASE WHEN total_liabilities > 0 THEN gap * total_liabilities / 0.6e0 END AS extra_market_cap,
    CASE WHEN total_liabilities > 0 AND x4 > 0 THEN total_liabilities * gap / (gap + 0.6e0 * x4) END AS liabilities_cut
FROM (
    SELECT *, if(zone = 'Distress', 1.81e0, 2.99e0) AS target_z, target_z - z_score AS gap
    FROM z_panel
    QUALIFY year = max(year) OVER (PARTITION BY ticker)
)
WHERE zone <> 'Safe'
