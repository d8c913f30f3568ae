-- uses: load_batch
SELECT ticker, year, market_cap FROM load_batch
UNION ALL FROM market_data ANTI JOIN load_batch USING (ticker, year)
