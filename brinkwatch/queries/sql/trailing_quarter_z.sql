WITH kept AS (
    SELECT
        ticker, quarter_end, report_id, date_trunc('quarter', quarter_end) AS quarter_start,
        coalesce(income.revenue, 0) AS revenue,
        coalesce(income.ebit, 0) AS ebit,
        coalesce(balance.total_assets, 0) AS assets,
        coalesce(balance.current_assets, 0) - coalesce(balance.current_liabilities, 0) AS working_capital,
        coalesce(balance.total_liabilities, 0) AS liabilities,
        coalesce(balance.retained_earnings, 0) AS retained,
        coalesce(market_cap, 0) AS cap
    FROM quarterly_reports
    WHERE ticker IS NOT NULL AND quarter_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, quarter_start ORDER BY filed_at DESC, report_id DESC) = 1
), sums AS (
    SELECT closing.report_id, sum(part.revenue) AS trailing_revenue, sum(part.ebit) AS trailing_ebit
    FROM kept AS closing JOIN kept AS part USING (ticker)
    WHERE part.quarter_start BETWEEN closing.quarter_start - INTERVAL 9 MONTH AND closing.quarter_start
    GROUP BY closing.report_id
    HAVING count(*) = 4
)
SELECT
    ticker, quarter_end, report_id, trailing_revenue, trailing_ebit,
    1.2e0 * (working_capital / assets) + 1.4e0 * (retained / assets) + 3.3e0 * (trailing_ebit / assets)
        + 0.6e0 * if(liabilities = 0, 0, cap / liabilities) + trailing_revenue / assets AS z_score,
    CASE WHEN z_score > 2.99e0 THEN 'Safe' WHEN z_score > 1.81e0 THEN 'Grey' ELSE 'Distress' END AS zone
FROM kept JOIN sums USING (report_id)
WHERE assets > 0
