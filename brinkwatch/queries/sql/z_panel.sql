-- Every scorable company-year with its amounts, ratios, Z-score and zone.
SELECT
    *,
    working_capital / total_assets AS x1,
    retained_earnings / total_assets AS x2,
    ebit / total_assets AS x3,
    if(total_liabilities = 0, 0, market_cap / total_liabilities) AS x4,
    revenue / total_assets AS x5,
    1.2e0 * x1 + 1.4e0 * x2 + 3.3e0 * x3 + 0.6e0 * x4 + 1.0e0 * x5 AS z_score,
    CASE WHEN z_score > 2.99e0 THEN 'Safe' WHEN z_score > 1.81e0 THEN 'Grey' ELSE 'Distress' END AS zone
FROM income_statement
JOIN balance_sheet USING (ticker, year)
JOIN (SELECT ticker, year, coalesce(market_cap, 0) AS market_cap FROM market_data) USING (ticker, year)
WHERE total_assets > 0
