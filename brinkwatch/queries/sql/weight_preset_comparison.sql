-- uses: distress_ranking, scores_by_scaling
SELECT
    ticker, year,
    coded.composite_score AS coded_score,
    coded.distress_probability AS coded_probability,
    risk_rank AS coded_rank,
    assessment AS coded_assessment,
    0.4e0 * altman_score + 0.25e0 * profitability_score + 0.2e0 * liquidity_score
        + 0.15e0 * (0.6e0 * turnover + 0.4e0 * (100 - leverage)) AS documented_score,
    100 / (1 + exp(0.1e0 * (documented_score - 50))) AS documented_probability,
    row_number() OVER (ORDER BY documented_probability DESC, ticker) AS documented_rank,
    CASE WHEN documented_probability >= 70 THEN 'High Risk'
         WHEN documented_probability >= 40 THEN 'Moderate Risk' ELSE 'Low Risk' END AS documented_assessment,
    coded_assessment <> documented_assessment AS assessment_changed
FROM distress_ranking AS coded JOIN scores_by_scaling USING (ticker, year)
WHERE scaling = 'panel'
