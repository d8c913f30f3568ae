-- uses: revenue_billions, z_score_job, composite_score_job
SELECT money.*, z_score, zone, distress_probability
FROM revenue_billions AS money
LEFT JOIN z_score_job USING (ticker, year)
LEFT JOIN composite_score_job USING (ticker, year)
WHERE ticker = (
    SELECT ticker FROM companies JOIN income_statement USING (ticker) ORDER BY display_order, ticker LIMIT 1
)
