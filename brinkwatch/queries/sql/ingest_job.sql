-- uses: load_batch
SELECT * EXCLUDE (fetch_id, period_end) FROM load_batch
UNION ALL BY NAME
SELECT *
FROM (
    FROM income_statement
    FULL JOIN balance_sheet USING (ticker, year)
    FULL JOIN cash_flow USING (ticker, year)
    FULL JOIN market_data USING (ticker, year)
)
ANTI JOIN load_batch USING (ticker, year)
