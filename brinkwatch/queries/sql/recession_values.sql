-- Each listed company's newest Z-scored year under every supplied recession shock.
-- uses: z_panel
WITH exposed AS (FROM z_panel SEMI JOIN companies USING (ticker) QUALIFY year = max(year) OVER (PARTITION BY ticker)),
     shocks AS (FROM supplied_shocks WHERE scenario = 'Recession')
SELECT ticker, z_score, stressed_z FROM ({{stressed_values}})
