-- The provider's label for each stored amount.
SELECT * FROM (VALUES
    ('revenue', 'income', 'Total Revenue'),
    ('gross_profit', 'income', 'Gross Profit'),
    ('ebit', 'income', 'EBIT'),
    ('net_income', 'income', 'Net Income'),
    ('total_assets', 'balance', 'Total Assets'),
    ('current_assets', 'balance', 'Current Assets'),
    ('current_liabilities', 'balance', 'Current Liabilities'),
    ('total_liabilities', 'balance', 'Total Liabilities Net Minority Interest'),
    ('retained_earnings', 'balance', 'Retained Earnings'),
    ('shareholders_equity', 'balance', 'Stockholders Equity'),
    ('operating_cash_flow', 'cashflow', 'Operating Cash Flow'),
    ('capital_expenditure', 'cashflow', 'Capital Expenditure')
) AS labels(amount, statement, line_item)
