-- uses: composite_score_job
SELECT
    row_number() OVER (ORDER BY display_order, ticker, year DESC) AS line_no,
    ticker, year,
    round(COLUMNS('^.*_(score|probability)$')::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS '\0',
    round(scores.distress_probability::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR || '%' AS distress_label
FROM composite_score_job AS scores JOIN companies USING (ticker)
