-- uses: supplied_shock_stress
SELECT *, row_number() OVER (ORDER BY round(avg_z_change, 9), ticker) = 1 AS is_most_vulnerable
FROM (
    SELECT ticker, count(*)::INTEGER AS n_scenarios, avg(z_change) AS avg_z_change
    FROM supplied_shock_stress
    GROUP BY ticker
)
