-- uses: z_panel, composite_score_job
SELECT
    ticker, year, revenue, ebit, net_income, total_assets, total_liabilities, working_capital, retained_earnings,
    shareholders_equity, current_assets, current_liabilities, market_cap, z_score, zone, composite_score,
    distress_probability
FROM z_panel JOIN composite_score_job USING (ticker, year)
QUALIFY year = max(year) OVER (PARTITION BY ticker)
