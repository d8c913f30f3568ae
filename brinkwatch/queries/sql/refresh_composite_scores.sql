-- uses: composite_score_job, loaded_income, loaded_balance, loaded_cash_flow, loaded_market
WITH renewed AS (
    WITH income_statement AS (FROM loaded_income), balance_sheet AS (FROM loaded_balance),
         cash_flow AS (FROM loaded_cash_flow), market_data AS (FROM loaded_market)
    FROM ({{composite_score_job}})
)
SELECT
    renewed.*,
    earlier.distress_probability AS previous_probability,
    if(earlier.ticker IS NULL, 'added', 'current') AS state
FROM renewed LEFT JOIN composite_score_job AS earlier USING (ticker, year)
UNION ALL
SELECT *, distress_probability, 'stale' FROM composite_score_job ANTI JOIN renewed USING (ticker, year)
