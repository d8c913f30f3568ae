-- uses: ingest_job
SELECT ticker, year, free_cash_flow FROM ingest_job WHERE free_cash_flow IS NOT NULL
