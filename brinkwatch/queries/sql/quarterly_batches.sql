-- The batch of each calendar quarter's own items. A ticker takes its quarter as a prefix, which keeps the loads apart.
-- uses: usable_items
WITH by_quarter AS (
    SELECT * EXCLUDE (number)
        REPLACE (last_day(date_trunc('quarter', fetched_at) + INTERVAL 2 MONTH) || ticker AS ticker)
    FROM usable_items
)
SELECT left(ticker, 10)::DATE AS load_end, * EXCLUDE (fetch_id, period_end) REPLACE (ticker[11:] AS ticker)
FROM (WITH statement_items AS (FROM by_quarter), companies AS (FROM by_quarter) FROM ({{load_batch}}))
