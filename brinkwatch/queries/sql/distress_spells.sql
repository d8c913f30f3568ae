-- uses: z_panel
WITH spells AS (
    SELECT
        ticker, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS n_years,
        min(z_score) AS lowest_z, first(year ORDER BY z_score, year) AS lowest_year
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS run
        FROM z_panel
        WHERE zone = 'Distress'
    )
    GROUP BY ticker, run
)
SELECT
    spells.*,
    CASE WHEN list_contains(years, last_year + 1) THEN 'recovered'
         WHEN list_max(years) = last_year THEN 'ongoing' ELSE 'gap' END AS outcome
FROM spells JOIN (SELECT ticker, list(year) AS years FROM z_panel GROUP BY ticker) USING (ticker)
