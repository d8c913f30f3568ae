-- uses: z_score_job, refresh_z_scores, load_batch
SELECT
    ticker, year, earlier.z_score AS stored_z, earlier.zone AS stored_zone, fetch_id,
    if(state = 'stale', NULL, later.z_score) AS loaded_z,
    if(state = 'stale', 'Unscored', later.zone) AS loaded_zone
FROM z_score_job AS earlier JOIN refresh_z_scores AS later USING (ticker, year) JOIN load_batch USING (ticker, year)
WHERE stored_zone <> loaded_zone
