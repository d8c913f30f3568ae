-- Composite scores with bounds from the whole panel, from its 1st and 99th percentiles, and from sector peers.
-- uses: metric_values, sectors
WITH bounded AS (
    SELECT 'panel' AS scaling, *, min(value) OVER pooled AS lo, max(value) OVER pooled AS hi
    FROM metric_values WINDOW pooled AS (PARTITION BY metric)
    UNION ALL
    SELECT 'clipped', *, quantile_cont(value, 0.01e0) OVER pooled, quantile_cont(value, 0.99e0) OVER pooled
    FROM metric_values WINDOW pooled AS (PARTITION BY metric)
    UNION ALL
    SELECT 'sector', metric_values.*, min(value) OVER peers, max(value) OVER peers
    FROM metric_values JOIN sectors USING (ticker) WINDOW peers AS (PARTITION BY metric, sector, year)
), scaled AS (
    SELECT *, if(hi = lo, 50, 100 * (least(greatest(value, lo), hi) - lo) / (hi - lo)) AS n FROM bounded
)
SELECT
    scaling, ticker, year,
    max(n) FILTER (metric = 'asset_turnover') AS turnover,
    max(n) FILTER (metric = 'debt_to_equity') AS leverage,
    (count(*) FILTER (value < lo OR value > hi))::INTEGER AS n_clipped,
    max(n) FILTER (metric = 'z_score') AS altman_score,
    sum(0.5e0 * n) FILTER (metric IN ('net_profit_margin', 'return_on_assets')) AS profitability_score,
    sum(0.5e0 * n) FILTER (metric IN ('current_ratio', 'fcf_margin')) AS liquidity_score,
    0.6e0 * turnover + (100 - leverage) AS efficiency_score,
    0.4e0 * altman_score + 0.35e0 * profitability_score + 0.2e0 * liquidity_score + 0.15e0 * efficiency_score
        AS composite_score,
    100 / (1 + exp(0.1e0 * (composite_score - 50))) AS distress_probability
FROM scaled
GROUP BY scaling, ticker, year
