-- uses: metric_values
WITH scaled AS (
    SELECT
        *,
        min(value) OVER (PARTITION BY metric) AS lo,
        max(value) OVER (PARTITION BY metric) AS hi,
        if(hi = lo, 50, 100 * (value - lo) / (hi - lo)) AS n
    FROM metric_values
)
SELECT
    ticker, year,
    max(n) FILTER (metric = 'z_score') AS scaled_z_score,
    max(n) FILTER (metric = 'net_profit_margin') AS scaled_net_profit_margin,
    max(n) FILTER (metric = 'return_on_assets') AS scaled_return_on_assets,
    max(n) FILTER (metric = 'current_ratio') AS scaled_current_ratio,
    max(n) FILTER (metric = 'fcf_margin') AS scaled_fcf_margin,
    max(n) FILTER (metric = 'asset_turnover') AS scaled_asset_turnover,
    100 - max(n) FILTER (metric = 'debt_to_equity') AS scaled_debt_to_equity
FROM scaled
GROUP BY ticker, year
