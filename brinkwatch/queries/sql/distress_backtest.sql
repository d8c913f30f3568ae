-- uses: composite_score_job, z_score_job, event_labels
SELECT
    zone, least(floor(distress_probability / 10), 9)::INTEGER AS band,
    count(*) AS n_company_years,
    sum(label)::BIGINT AS n_events,
    avg(distress_probability) AS predicted_percent,
    100 * avg(label) AS observed_percent,
    avg((distress_probability / 100 - label) ^ 2) AS brier_score
FROM composite_score_job JOIN z_score_job USING (ticker, year) JOIN event_labels USING (ticker, year)
GROUP BY zone, band
