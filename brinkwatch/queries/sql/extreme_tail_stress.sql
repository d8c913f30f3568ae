-- uses: latest_financials
WITH numbered AS (SELECT *, unnest(range(50000))::INTEGER AS sim_id FROM scenarios),
     shocks AS (FROM ({{keyed_draws}})), exposed AS (FROM latest_financials)
SELECT
    ticker, scenario, tails[1] AS one_in_200_z, tails[2] AS one_in_1000_z,
    CASE WHEN tails[2] > 2.99e0 THEN 'Safe' WHEN tails[2] > 1.81e0 THEN 'Grey' ELSE 'Distress' END AS zone
FROM (
    SELECT ticker, scenario, quantile_cont(stressed_z, [0.005e0, 0.001e0]) AS tails
    FROM ({{stressed_values}}) GROUP BY ticker, scenario
)
