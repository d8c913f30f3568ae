SELECT
    ticker, year,
    income_statement.year IS NOT NULL AS has_income,
    balance_sheet.year IS NOT NULL AS has_balance,
    cash_flow.year IS NOT NULL AS has_cash_flow,
    market_data.year IS NOT NULL AS has_market,
    total_assets,
    has_income AND has_balance AND has_market AND total_assets > 0 AS has_z_score
FROM income_statement
FULL JOIN balance_sheet USING (ticker, year)
FULL JOIN cash_flow USING (ticker, year)
FULL JOIN market_data USING (ticker, year)
WHERE NOT (has_income AND has_balance AND has_cash_flow AND has_market) OR total_assets <= 0
