-- uses: parsed_items, rejected_items, amount_labels, feed_company_years, fetched_cells
WITH fates AS (
    SELECT
        fetch_id,
        CASE WHEN row_number() OVER (PARTITION BY item_id) > 1 THEN 'repeated'
             WHEN item_id IN (SELECT item_id FROM rejected_items) THEN 'rejected'
             WHEN amount IS NULL THEN 'other_label'
             WHEN year IS NULL THEN 'passed_over'
             WHEN item_id NOT IN (SELECT item_id FROM fetched_cells) THEN 'corrected'
             WHEN number IS NULL THEN 'unreadable' ELSE 'loaded' END AS fate
    FROM parsed_items
    LEFT JOIN amount_labels USING (statement, line_item)
    LEFT JOIN feed_company_years USING (ticker, fetch_id, period_end)
)
SELECT
    fetch_id,
    count(*) AS n_read,
    count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'other_label') AS n_other_label,
    count(*) FILTER (fate = 'passed_over') AS n_passed_over,
    count(*) FILTER (fate = 'corrected') AS n_corrected,
    count(*) FILTER (fate = 'unreadable') AS n_unreadable,
    count(*) FILTER (fate = 'loaded') AS n_loaded
FROM fates
GROUP BY fetch_id
