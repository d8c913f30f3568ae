-- The area under the curve from the rank sum of the event-free rows (Mann and Whitney, 1947).
-- uses: composite_score_job, z_score_job, event_labels
WITH scores AS (
    SELECT
        year, label,
        unnest(['z_score', 'composite_score']) AS score_name,
        unnest([z_score, composite_score]) AS score
    FROM composite_score_job JOIN z_score_job USING (ticker, year) JOIN event_labels USING (ticker, year)
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM scores WINDOW rising AS (PARTITION BY year, score_name ORDER BY score)
)
SELECT
    year, score_name,
    count(*) FILTER (label = 1) AS n_events,
    count(*) FILTER (label = 0) AS n_others,
    (sum(mid_rank) FILTER (label = 0) - n_others * (n_others + 1) / 2) / nullif(n_events * n_others, 0) AS auc
FROM ranked
GROUP BY year, score_name
