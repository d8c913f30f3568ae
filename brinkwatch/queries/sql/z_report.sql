-- Going through text applies rounding to the decimal that a double prints as, so 0.1235 gives 0.124.
-- uses: z_panel
SELECT
    row_number() OVER (ORDER BY display_order, ticker, year DESC) AS line_no,
    ticker, company_name, year,
    round(COLUMNS('^(x[1-5]|z_score)$')::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS '\0',
    zone
FROM z_panel JOIN companies USING (ticker)
