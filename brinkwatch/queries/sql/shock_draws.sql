WITH numbered AS (SELECT *, unnest(range(10000))::INTEGER AS sim_id FROM scenarios)
FROM ({{keyed_draws}})
