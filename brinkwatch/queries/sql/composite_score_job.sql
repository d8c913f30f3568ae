-- uses: scores_by_scaling
SELECT * EXCLUDE (scaling, turnover, leverage, n_clipped) FROM scores_by_scaling WHERE scaling = 'panel'
