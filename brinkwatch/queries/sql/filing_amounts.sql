-- The zero-filled amounts of every ticker, fetch and period.
-- uses: fetched_cells, amount_labels
SELECT
    ticker, fetch_id, period_end,
    coalesce(max(number) FILTER (amount = 'revenue'), 0) AS revenue,
    coalesce(max(number) FILTER (amount = 'gross_profit'), 0) AS gross_profit,
    coalesce(max(number) FILTER (amount = 'ebit'), 0) AS ebit,
    coalesce(max(number) FILTER (amount = 'net_income'), 0) AS net_income,
    coalesce(max(number) FILTER (amount = 'total_assets'), 0) AS total_assets,
    coalesce(max(number) FILTER (amount = 'current_assets'), 0) AS current_assets,
    coalesce(max(number) FILTER (amount = 'current_liabilities'), 0) AS current_liabilities,
    coalesce(max(number) FILTER (amount = 'total_liabilities'), 0) AS total_liabilities,
    coalesce(max(number) FILTER (amount = 'retained_earnings'), 0) AS retained_earnings,
    coalesce(max(number) FILTER (amount = 'shareholders_equity'), 0) AS shareholders_equity,
    current_assets - current_liabilities AS working_capital,
    coalesce(max(number) FILTER (amount = 'operating_cash_flow'), 0) AS operating_cash_flow,
    coalesce(max(number) FILTER (amount = 'capital_expenditure'), 0) AS capital_expenditure,
    operating_cash_flow - abs(capital_expenditure) AS free_cash_flow
FROM fetched_cells LEFT JOIN amount_labels USING (statement, line_item)
GROUP BY ticker, fetch_id, period_end
