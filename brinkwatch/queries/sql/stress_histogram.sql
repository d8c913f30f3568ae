-- uses: recession_values
WITH ranges AS (
    SELECT
        ticker, count(*) AS n, min(stressed_z) = max(stressed_z) AS is_flat,
        min(stressed_z) - if(is_flat, 0.5e0, 0) AS lo,
        (max(stressed_z) + if(is_flat, 0.5e0, 0) - lo) / 50 AS width
    FROM recession_values
    GROUP BY ticker
), counts AS (
    SELECT ticker, if(is_flat, 26, least(floor((stressed_z - lo) / width) + 1, 50))::INTEGER AS bin, count(*) AS held
    FROM recession_values JOIN ranges USING (ticker)
    GROUP BY ALL
)
SELECT
    ticker, bin, lo + (bin - 1) * width AS bin_lo, lo + bin * width AS bin_hi,
    coalesce(held, 0) AS n_draws, n_draws / (n * width) AS density
FROM (SELECT *, unnest(range(1, 51))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (ticker, bin)
