-- uses: parsed_items
SELECT * EXCLUDE (number), coalesce(number, 0) AS amount, number IS NOT NULL AS is_readable
FROM parsed_items SEMI JOIN companies USING (ticker)
