-- uses: z_panel
SELECT
    ticker, company_name, display_order, year, z_score,
    (row_number() OVER (PARTITION BY ticker ORDER BY year))::INTEGER AS point_no,
    year = max(year) OVER (PARTITION BY ticker) AS is_last
FROM z_panel JOIN companies USING (ticker)
