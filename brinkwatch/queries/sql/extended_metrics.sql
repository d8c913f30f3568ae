-- uses: z_panel
SELECT
    ticker, year,
    if(revenue = 0, 0, net_income / revenue) AS net_profit_margin,
    net_income / total_assets AS return_on_assets,
    if(current_liabilities = 0, 0, current_assets / current_liabilities) AS current_ratio,
    if(revenue = 0, 0, free_cash_flow / revenue) AS fcf_margin,
    revenue / total_assets AS asset_turnover,
    if(shareholders_equity = 0, 0, total_liabilities / shareholders_equity) AS debt_to_equity,
    revenue, net_income, total_assets, total_liabilities, shareholders_equity, free_cash_flow, z_score, zone
FROM z_panel JOIN cash_flow USING (ticker, year)
