-- uses: feed_company_years, amount_labels, fetched_cells
SELECT
    year, amount,
    count(*) AS n_company_years,
    count(*) FILTER (item_id IS NULL) AS n_absent,
    count(*) FILTER (item_id IS NOT NULL AND number IS NULL) AS n_unreadable,
    count(*) FILTER (number = 0) AS n_zero,
    count(*) FILTER (number <> 0) AS n_nonzero
FROM (SELECT *, unnest((SELECT list(amount) FROM amount_labels)) AS amount FROM feed_company_years)
JOIN amount_labels USING (amount)
LEFT JOIN fetched_cells USING (ticker, fetch_id, period_end, statement, line_item)
GROUP BY year, amount
