-- uses: shock_draws
WITH supplied_shocks AS (FROM shock_draws)
FROM ({{supplied_shock_stress}})
