-- The normal shocks of each scenario and `sim_id` in `numbered`, which the enclosing statement defines.
WITH digests AS (
    SELECT *, md5('42|' || scenario || '|' || sim_id) AS digest
    FROM numbered
), uniforms AS (
    SELECT *, [(('0x' || substr(digest, at_, 8))::BIGINT + 0.5e0) / 2 ^ 32 FOR at_ IN [1, 9, 17, 25]] AS u FROM digests
)
SELECT
    scenario, sim_id,
    revenue_mean + revenue_std * sqrt(-2 * ln(u[1])) * cos(2 * pi() * u[2]) AS revenue_shock,
    cost_mean + cost_std * sqrt(-2 * ln(u[1])) * sin(2 * pi() * u[2]) AS cost_shock,
    asset_mean + asset_std * sqrt(-2 * ln(u[3])) * cos(2 * pi() * u[4]) AS asset_shock
FROM uniforms
