-- The sector of every ticker that has an income statement.
SELECT DISTINCT ticker, coalesce(sector, 'Unknown') AS sector FROM income_statement LEFT JOIN companies USING (ticker)
