-- The one item that counts for each cell of each fetch.
-- uses: usable_items
SELECT *
FROM usable_items
QUALIFY row_number() OVER (PARTITION BY ticker, fetch_id, statement, line_item, period_end ORDER BY item_id DESC) = 1
