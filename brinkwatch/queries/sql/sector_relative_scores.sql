-- uses: scores_by_scaling, composite_score_job, sectors
SELECT
    ticker, year, sector,
    count(*) OVER (PARTITION BY sector, year) AS n_peers,
    peers.composite_score AS sector_score,
    peers.distress_probability AS sector_probability,
    row_number() OVER (PARTITION BY sector, year ORDER BY round(sector_probability, 9) DESC, ticker) AS sector_rank,
    panel.distress_probability AS panel_probability
FROM scores_by_scaling AS peers JOIN composite_score_job AS panel USING (ticker, year) JOIN sectors USING (ticker)
WHERE scaling = 'sector'
