-- uses: recession_values
WITH ranges AS (
    SELECT
        ticker, min(stressed_z) - 0.05e0 AS range_lo, max(stressed_z) + 0.05e0 AS range_hi,
        z_score AS baseline_z, median(stressed_z) AS median_z
    FROM recession_values
    GROUP BY ticker, z_score
), bands AS (
    SELECT
        ticker,
        unnest(['Distress', 'Grey', 'Safe']) AS zone,
        unnest([range_lo, greatest(range_lo, 1.81e0), greatest(range_lo, 2.99e0)]) AS band_lo,
        unnest([least(range_hi, 1.81e0), least(range_hi, 2.99e0), range_hi]) AS band_hi,
        * EXCLUDE (ticker)
    FROM ranges
)
FROM bands WHERE band_hi > band_lo
