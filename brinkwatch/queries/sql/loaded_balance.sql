-- uses: ingest_job
SELECT
    ticker, year, total_assets, current_assets, current_liabilities, total_liabilities, retained_earnings,
    shareholders_equity, working_capital
FROM ingest_job
WHERE total_assets IS NOT NULL
