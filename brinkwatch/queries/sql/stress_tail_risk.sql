-- uses: supplied_values
SELECT
    ticker, scenario, count(*) AS n_shocks,
    avg((stressed_z <= 1.81e0)::DOUBLE) AS distress_share,
    avg((stressed_z > 1.81e0 AND stressed_z <= 2.99e0)::DOUBLE) AS grey_share,
    avg((stressed_z > 2.99e0)::DOUBLE) AS safe_share,
    list_avg(list_sort(list(stressed_z))[1 : (n_shocks + 19) // 20]) AS tail_mean_z,
    min(stressed_z) AS worst_z
FROM supplied_values
GROUP BY ticker, scenario
