-- uses: metric_values, loaded_income, loaded_balance, loaded_cash_flow, loaded_market
WITH loaded_values AS (
    WITH income_statement AS (FROM loaded_income), balance_sheet AS (FROM loaded_balance),
         cash_flow AS (FROM loaded_cash_flow), market_data AS (FROM loaded_market)
    FROM ({{metric_values}})
), deciles AS (
    SELECT metric, [ordered[(len(ordered) * j + 9) // 10] FOR j IN range(1, 10)] AS cuts
    FROM (SELECT metric, list(value ORDER BY value) AS ordered FROM metric_values GROUP BY metric)
), binned AS (
    SELECT year, metric, len([cut FOR cut IN cuts IF cut < value]) AS bin
    FROM (SELECT year, metric, value FROM loaded_values UNION ALL SELECT NULL, metric, value FROM metric_values)
    JOIN deciles USING (metric)
), totals AS (
    SELECT year, metric, count(*) AS n_rows FROM binned GROUP BY ALL
), shares AS (
    SELECT year, metric, bin, n_rows, (coalesce(n, 0) + 0.5e0) / (n_rows + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM totals)
    LEFT JOIN (SELECT year AS of_year, metric AS of_metric, bin AS of_bin, count(*) AS n FROM binned GROUP BY ALL)
        ON of_year IS NOT DISTINCT FROM year AND of_metric = metric AND of_bin = bin
)
SELECT
    p.year, metric, p.n_rows,
    sum((p.share - q.share) * ln(p.share / q.share)) AS psi,
    psi >= 0.25e0 AND p.n_rows >= 100 AS drifted
FROM shares AS p JOIN shares AS q USING (metric, bin)
WHERE p.year IS NOT NULL AND q.year IS NULL
GROUP BY p.year, metric, p.n_rows
