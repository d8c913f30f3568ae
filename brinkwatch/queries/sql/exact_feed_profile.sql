-- The true counts that the feed profile estimates.
SELECT
    statement, line_item,
    count(*) AS n_rows,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    count(DISTINCT ticker) AS tickers,
    count(DISTINCT (ticker, period_end)) AS cells
FROM statement_items
WHERE ticker IS NOT NULL AND statement IS NOT NULL AND line_item IS NOT NULL AND period_end IS NOT NULL
GROUP BY statement, line_item
