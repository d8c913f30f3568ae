SELECT DISTINCT
    item_id, fetch_id, ticker, statement, line_item, period_end, value,
    CASE WHEN ticker IS NULL THEN 'no_ticker'
         WHEN companies.ticker IS NULL THEN 'unlisted_ticker'
         WHEN statement IS NULL OR statement NOT IN ('income', 'balance', 'cashflow') THEN 'bad_statement'
         WHEN line_item IS NULL THEN 'no_line_item'
         WHEN period_end IS NULL THEN 'no_period_end' END AS reason
FROM statement_items LEFT JOIN companies USING (ticker)
WHERE reason IS NOT NULL
