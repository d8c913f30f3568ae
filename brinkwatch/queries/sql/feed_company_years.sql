-- uses: usable_items, filing_amounts
SELECT ticker, year, fetch_id, period_end, filing_amounts.* EXCLUDE (ticker, fetch_id, period_end)
FROM (
    SELECT ticker, year(period_end)::INTEGER AS year, fetch_id, period_end
    FROM usable_items
    WHERE statement = 'income'
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY fetched_at DESC, fetch_id DESC, period_end DESC) = 1
)
JOIN filing_amounts USING (ticker, fetch_id, period_end)
