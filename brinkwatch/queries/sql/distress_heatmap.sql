-- uses: composite_score_job
SELECT ticker, company_name, display_order, year, distress_probability
FROM (SELECT *, unnest((SELECT list(DISTINCT year) FROM composite_score_job)) AS year FROM companies)
LEFT JOIN composite_score_job USING (ticker, year)
