-- uses: z_panel
SELECT
    ticker, year, z_score, zone,
    lead(year) OVER newest_first AS previous_year,
    z_score - lead(z_score) OVER newest_first AS z_change,
    CASE WHEN previous_year IS NULL THEN 'N/A' WHEN z_change > 0.1e0 THEN 'Improving'
         WHEN z_change < -0.1e0 THEN 'Declining' ELSE 'Stable' END AS trend
FROM z_panel JOIN companies USING (ticker)
WINDOW newest_first AS (PARTITION BY ticker ORDER BY year DESC)
QUALIFY row_number() OVER newest_first = 1
