-- uses: latest_financials
SELECT
    row_number() OVER (ORDER BY distress_probability DESC, ticker) AS risk_rank,
    ticker, year, zone, composite_score, distress_probability,
    CASE WHEN distress_probability >= 70 THEN 'High Risk'
         WHEN distress_probability >= 40 THEN 'Moderate Risk' ELSE 'Low Risk' END AS assessment
FROM latest_financials
