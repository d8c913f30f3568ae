-- uses: fetched_cells
WITH readings AS (
    SELECT
        *,
        lag(number) OVER (PARTITION BY ticker, statement, line_item, period_end ORDER BY fetched_at, fetch_id)
            AS old_value
    FROM fetched_cells
    WHERE number IS NOT NULL
)
SELECT
    ticker, statement, line_item, period_end,
    (row_number() OVER (PARTITION BY ticker, statement, line_item, period_end ORDER BY fetched_at, fetch_id))::INTEGER
        AS revision,
    fetch_id, fetched_at, old_value, number AS new_value
FROM readings
WHERE number <> old_value
