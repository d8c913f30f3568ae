-- Whether each Z-scored company-year was followed by a credit event in the next year.
-- uses: z_panel
SELECT
    ticker, year,
    EXISTS (FROM distress_events AS e WHERE e.ticker = z.ticker AND year(e.event_date) = z.year + 1)::INTEGER AS label
FROM z_panel AS z
