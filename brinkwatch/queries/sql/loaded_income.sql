-- uses: ingest_job
SELECT ticker, year, revenue, gross_profit, ebit, net_income FROM ingest_job WHERE revenue IS NOT NULL
