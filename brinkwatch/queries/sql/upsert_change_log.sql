-- uses: load_batch
WITH layout AS (
    SELECT table_name, unnest(amounts) AS amount, generate_subscripts(amounts, 1) AS place
    FROM (VALUES
        ('income_statement', ['revenue', 'gross_profit', 'ebit', 'net_income']),
        ('balance_sheet', ['total_assets', 'current_assets', 'current_liabilities', 'total_liabilities',
                           'retained_earnings', 'shareholders_equity', 'working_capital']),
        ('cash_flow', ['operating_cash_flow', 'capital_expenditure', 'free_cash_flow']),
        ('market_data', ['market_cap'])
    ) AS stored_tables(table_name, amounts)
), offered AS (
    FROM load_batch UNPIVOT (new_value FOR amount IN (COLUMNS(* EXCLUDE (ticker, year, fetch_id, period_end))))
), held AS (
    FROM income_statement UNPIVOT (old_value FOR amount IN (COLUMNS(* EXCLUDE (ticker, year))))
    UNION ALL FROM balance_sheet UNPIVOT (old_value FOR amount IN (COLUMNS(* EXCLUDE (ticker, year))))
    UNION ALL FROM cash_flow UNPIVOT (old_value FOR amount IN (COLUMNS(* EXCLUDE (ticker, year))))
    UNION ALL SELECT ticker, year, 'market_cap', market_cap FROM market_data
), compared AS (
    SELECT *, held.ticker IS NULL AS is_new, NOT is_new AND old_value IS DISTINCT FROM new_value AS differs
    FROM offered JOIN layout USING (amount) LEFT JOIN held USING (ticker, year, amount)
)
SELECT
    table_name, ticker, year,
    CASE WHEN bool_or(is_new) THEN 'insert' WHEN bool_or(differs) THEN 'update' ELSE 'unchanged' END AS action,
    coalesce(string_agg(amount, ',' ORDER BY place) FILTER (differs), '') AS changed_columns,
    (count(*) FILTER (old_value <> 0 AND new_value = 0))::INTEGER AS n_zeroed
FROM compared
GROUP BY table_name, ticker, year
