-- uses: z_timeline, distress_heatmap, category_profile, latest_financials
SELECT
    'z_timeline' AS dataset, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, coalesce(sum(z_score), 0) AS total
FROM z_timeline
UNION ALL
SELECT 'distress_heatmap', count(*), count(DISTINCT ticker), coalesce(sum(distress_probability), 0)
FROM distress_heatmap
UNION ALL
SELECT 'category_profile', count(*), count(DISTINCT ticker), coalesce(sum(score), 0)
FROM category_profile
UNION ALL
SELECT 'stress_comparison', count(*), count(*), coalesce(sum(z_score), 0)
FROM latest_financials SEMI JOIN companies USING (ticker)
WHERE EXISTS (FROM scenarios)
UNION ALL
SELECT 'stress_histogram', 50 * count(*), count(*), 10000 * count(*)
FROM z_timeline
WHERE is_last AND EXISTS (FROM scenarios WHERE scenario = 'Recession')
