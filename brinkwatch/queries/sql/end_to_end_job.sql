-- uses: loaded_income, loaded_balance, loaded_cash_flow, loaded_market
WITH income_statement AS (FROM loaded_income), balance_sheet AS (FROM loaded_balance),
     cash_flow AS (FROM loaded_cash_flow), market_data AS (FROM loaded_market)
SELECT
    ticker, scenario, year, baseline_z AS z_score, ranking.zone, composite_score, distress_probability, assessment,
    risk_rank, median_z, p5_z, p1_z, stress.zone AS stressed_zone, z_change
FROM ({{distress_ranking}}) AS ranking JOIN ({{stress_test_job}}) AS stress USING (ticker, year)
