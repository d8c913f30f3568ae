-- uses: z_panel, distress_spells
SELECT
    events.*, z_score AS previous_z, zone AS previous_zone,
    CASE WHEN zone IS NOT NULL THEN coalesce(event_year - first_year, 0) END AS years_warned
FROM (
    SELECT ticker, year(event_date)::INTEGER AS event_year, min(event_date) AS first_event
    FROM distress_events
    WHERE ticker IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
) AS events
LEFT JOIN z_panel AS z ON z.ticker = events.ticker AND z.year = event_year - 1
LEFT JOIN distress_spells AS spells ON spells.ticker = events.ticker AND z.year BETWEEN first_year AND last_year
