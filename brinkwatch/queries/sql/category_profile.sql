-- uses: composite_score_job
SELECT
    ticker, year,
    unnest(['Altman Z-Score', 'Profitability', 'Liquidity', 'Efficiency']) AS category,
    unnest([1, 2, 3, 4]) AS axis_no,
    unnest([altman_score, profitability_score, liquidity_score, efficiency_score]) AS score
FROM (FROM composite_score_job QUALIFY year = max(year) OVER (PARTITION BY ticker))
