-- uses: z_panel
SELECT
    ticker, company_name, display_order,
    (SELECT count(*) FROM income_statement WHERE ticker = companies.ticker) AS years_loaded
FROM companies
WHERE ticker NOT IN (SELECT ticker FROM z_panel)
