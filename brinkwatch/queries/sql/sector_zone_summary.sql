-- uses: z_panel, sectors
SELECT
    year, coalesce(sector, 'All') AS sector, grouping(sector) = 1 AS is_total,
    count(*) AS n_companies,
    count(*) FILTER (zone = 'Safe') AS n_safe,
    count(*) FILTER (zone = 'Grey') AS n_grey,
    count(*) FILTER (zone = 'Distress') AS n_distress,
    median(z_score) AS median_z,
    sum(total_liabilities) AS total_liabilities,
    coalesce(sum(total_liabilities) FILTER (zone = 'Distress'), 0) AS distress_liabilities
FROM z_panel JOIN sectors USING (ticker)
GROUP BY year, ROLLUP (sector)
