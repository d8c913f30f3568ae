-- The seven inputs of the composite score in long form.
-- uses: extended_metrics
SELECT ticker, year, metric, value
FROM extended_metrics UNPIVOT (value FOR metric IN (
    z_score, net_profit_margin, return_on_assets, current_ratio, fcf_margin, asset_turnover, debt_to_equity
))
