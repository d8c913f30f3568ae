-- uses: rejected_items
SELECT count(*) AS n_read, count(*) FILTER (reason IS NULL) AS n_usable, count(reason) AS n_rejected
FROM statement_items LEFT JOIN rejected_items USING (item_id)
