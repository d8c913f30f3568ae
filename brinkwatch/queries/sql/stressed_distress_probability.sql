-- uses: supplied_values, composite_score_job, extended_metrics
WITH outcomes AS (
    SELECT
        ticker, scenario, scores.distress_probability AS baseline_prob, stressed_z,
        0.35e0 * profitability_score + 0.2e0 * liquidity_score + 0.15e0 * efficiency_score AS unstressed_part,
        (SELECT min(z_score) FROM extended_metrics) AS lo,
        (SELECT max(z_score) FROM extended_metrics) AS hi
    FROM supplied_values JOIN composite_score_job AS scores USING (ticker, year)
), probabilities AS (
    SELECT
        *,
        if(hi = lo, 50, 100 * (stressed_z - lo) / (hi - lo)) AS altman_score,
        100 / (1 + exp(0.1e0 * (0.4e0 * altman_score + unstressed_part - 50))) AS probability
    FROM outcomes
)
SELECT
    ticker, scenario, baseline_prob, avg(probability) AS mean_prob, max(probability) AS worst_prob,
    CASE WHEN mean_prob >= 70 THEN 'High Risk' WHEN mean_prob >= 40 THEN 'Moderate Risk' ELSE 'Low Risk' END
        AS assessment
FROM probabilities
GROUP BY ticker, scenario, baseline_prob
