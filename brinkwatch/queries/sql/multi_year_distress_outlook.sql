-- uses: z_panel, sectors
WITH RECURSIVE chains AS (
    SELECT
        sector,
        count(*) FILTER (a.zone = 'Safe') AS from_safe,
        count(*) FILTER (a.zone = 'Grey') AS from_grey,
        coalesce(avg((b.zone = 'Safe')::DOUBLE) FILTER (a.zone = 'Safe'), 1) AS safe_safe,
        coalesce(avg((b.zone = 'Grey')::DOUBLE) FILTER (a.zone = 'Safe'), 0) AS safe_grey,
        coalesce(avg((b.zone = 'Distress')::DOUBLE) FILTER (a.zone = 'Safe'), 0) AS safe_distress,
        coalesce(avg((b.zone = 'Safe')::DOUBLE) FILTER (a.zone = 'Grey'), 0) AS grey_safe,
        coalesce(avg((b.zone = 'Grey')::DOUBLE) FILTER (a.zone = 'Grey'), 1) AS grey_grey,
        coalesce(avg((b.zone = 'Distress')::DOUBLE) FILTER (a.zone = 'Grey'), 0) AS grey_distress
    FROM z_panel AS a
    JOIN sectors USING (ticker)
    JOIN z_panel AS b ON b.ticker = a.ticker AND b.year = a.year + 1
    GROUP BY sector
), chances AS (
    SELECT sector, 0 AS horizon, 0e0 AS safe, 0e0 AS grey FROM chains
    UNION ALL
    SELECT
        sector, horizon + 1,
        safe_distress + safe_safe * safe + safe_grey * grey,
        grey_distress + grey_safe * safe + grey_grey * grey
    FROM chances JOIN chains USING (sector)
    WHERE horizon < 10
)
SELECT
    sector, unnest(['Safe', 'Grey']) AS start_zone, horizon,
    unnest([from_safe, from_grey]) AS n_moves, unnest([safe, grey]) AS distress_chance
FROM chances JOIN chains USING (sector)
WHERE horizon > 0
