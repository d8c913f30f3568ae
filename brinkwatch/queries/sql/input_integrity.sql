WITH keyed(table_name, row_key, content) AS (
    SELECT 'companies', ticker::VARCHAR, to_json(t) FROM companies AS t
    UNION ALL SELECT 'fetch_log', fetch_id::VARCHAR, to_json(t) FROM fetch_log AS t
    UNION ALL SELECT 'statement_items', item_id::VARCHAR, to_json(t) FROM statement_items AS t
    UNION ALL SELECT 'market_quotes', quote_id::VARCHAR, to_json(t) FROM market_quotes AS t
    UNION ALL SELECT 'quarterly_reports', report_id::VARCHAR, to_json(t) FROM quarterly_reports AS t
    UNION ALL SELECT 'distress_events', event_id::VARCHAR, to_json(t) FROM distress_events AS t
    UNION ALL SELECT 'scenarios', scenario::VARCHAR, to_json(t) FROM scenarios AS t
    UNION ALL SELECT 'supplied_shocks', shock_id::VARCHAR, to_json(t) FROM supplied_shocks AS t
    UNION ALL SELECT 'income_statement', year || ' ' || ticker, to_json(t) FROM income_statement AS t
    UNION ALL SELECT 'balance_sheet', year || ' ' || ticker, to_json(t) FROM balance_sheet AS t
    UNION ALL SELECT 'cash_flow', year || ' ' || ticker, to_json(t) FROM cash_flow AS t
    UNION ALL SELECT 'market_data', year || ' ' || ticker, to_json(t) FROM market_data AS t
), per_key AS (
    SELECT table_name, row_key, count(*) AS copies, count(DISTINCT content) AS versions FROM keyed GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS n_rows,
    coalesce(sum(copies) FILTER (row_key IS NULL), 0)::BIGINT AS n_without_key,
    coalesce(sum(copies - 1) FILTER (row_key IS NOT NULL), 0)::BIGINT AS n_repeats,
    count(row_key) FILTER (versions > 1) AS n_conflicts
FROM unnest([
    'companies', 'fetch_log', 'statement_items', 'market_quotes', 'quarterly_reports', 'distress_events', 'scenarios',
    'supplied_shocks', 'income_statement', 'balance_sheet', 'cash_flow', 'market_data'
]) AS inputs(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
