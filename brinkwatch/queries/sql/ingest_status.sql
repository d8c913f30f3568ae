-- uses: feed_company_years, rejected_items
SELECT
    *,
    CASE WHEN last_error IS NOT NULL THEN 'failed' WHEN n_years > 0 THEN 'loaded'
         WHEN n_fetches > 0 THEN 'empty' ELSE 'not_fetched' END AS status
FROM (
    SELECT
        ticker,
        (SELECT count(DISTINCT fetch_id) FROM fetch_log WHERE ticker = c.ticker) AS n_fetches,
        (SELECT count(DISTINCT fetch_id) FROM fetch_log WHERE ticker = c.ticker AND error IS NOT NULL) AS n_failed,
        (SELECT error FROM fetch_log WHERE ticker = c.ticker ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
            AS last_error,
        (SELECT count(*) FROM feed_company_years WHERE ticker = c.ticker) AS n_years,
        (SELECT count(*) FROM rejected_items WHERE ticker = c.ticker) AS n_rejected
    FROM companies AS c
)
