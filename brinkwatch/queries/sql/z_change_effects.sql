-- uses: z_panel
SELECT
    * EXCLUDE (sizes),
    CASE WHEN list_max(sizes) > 0 THEN 'x' || list_position(sizes, list_max(sizes)) END AS main_driver
FROM (
    SELECT
        later.ticker, later.year, earlier.year AS previous_year,
        later.z_score - earlier.z_score AS z_change,
        1.2e0 * (later.x1 - earlier.x1) AS effect_x1,
        1.4e0 * (later.x2 - earlier.x2) AS effect_x2,
        3.3e0 * (later.x3 - earlier.x3) AS effect_x3,
        0.6e0 * (later.x4 - earlier.x4) AS effect_x4,
        1.0e0 * (later.x5 - earlier.x5) AS effect_x5,
        [abs(effect_x1), abs(effect_x2), abs(effect_x3), abs(effect_x4), abs(effect_x5)] AS sizes
    FROM z_panel AS later ASOF JOIN z_panel AS earlier ON later.ticker = earlier.ticker AND later.year > earlier.year
)
