-- Each company's newest fully scored year under every supplied shock.
-- uses: latest_financials
WITH exposed AS (FROM latest_financials), shocks AS (FROM supplied_shocks)
FROM ({{stressed_values}})
