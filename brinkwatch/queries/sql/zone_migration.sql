-- uses: z_panel
SELECT *, n_companies / sum(n_companies) OVER (PARTITION BY year, from_zone) AS share
FROM (
    SELECT earlier.year, earlier.zone AS from_zone, coalesce(later.zone, 'Unscored') AS to_zone, count(*) AS n_companies
    FROM z_panel AS earlier
    LEFT JOIN z_panel AS later ON later.ticker = earlier.ticker AND later.year = earlier.year + 1
    WHERE earlier.year < (SELECT max(year) FROM z_panel)
    GROUP BY ALL
)
