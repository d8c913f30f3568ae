-- Every row of `exposed` under every row of `shocks`. The enclosing statement defines both.
SELECT
    *,
    revenue * (1 + revenue_shock) AS stressed_revenue,
    ebit * (1 + revenue_shock) * (1 - cost_shock) AS stressed_ebit,
    total_assets * (1 + asset_shock) AS stressed_assets,
    working_capital * (1 + revenue_shock) AS stressed_working_capital,
    if(total_liabilities = 0, 0, 0.6e0 * market_cap / total_liabilities) + if(
        stressed_assets = 0, 0,
        (1.2e0 * stressed_working_capital + 1.4e0 * retained_earnings + 3.3e0 * stressed_ebit + stressed_revenue)
            / stressed_assets
    ) AS stressed_z
FROM (SELECT *, unnest((SELECT list(shocks) FROM shocks), recursive := true) FROM exposed)
