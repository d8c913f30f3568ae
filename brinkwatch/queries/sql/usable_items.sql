-- Statement items that a load can use, once each.
-- uses: parsed_items
SELECT DISTINCT *
FROM parsed_items
WHERE ticker IN (SELECT ticker FROM companies)
  AND statement IN ('income', 'balance', 'cashflow')
  AND line_item IS NOT NULL
  AND period_end IS NOT NULL
