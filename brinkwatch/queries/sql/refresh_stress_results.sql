-- uses: supplied_shock_stress, loaded_income, loaded_balance, loaded_cash_flow, loaded_market
WITH renewed AS (
    WITH income_statement AS (FROM loaded_income), balance_sheet AS (FROM loaded_balance),
         cash_flow AS (FROM loaded_cash_flow), market_data AS (FROM loaded_market)
    FROM ({{supplied_shock_stress}})
)
SELECT
    renewed.*,
    earlier.year AS previous_year,
    if(earlier.ticker IS NULL, 'added', 'current') AS state
FROM renewed LEFT JOIN supplied_shock_stress AS earlier USING (ticker, scenario)
UNION ALL
SELECT *, year, 'stale' FROM supplied_shock_stress ANTI JOIN renewed USING (ticker, scenario)
