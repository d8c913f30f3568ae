-- Scores the whole panel before any load and after each, and compares each state with the one before.
-- uses: quarterly_batches
WITH versions AS (
    SELECT dense_rank() OVER (ORDER BY load_end) AS since, * FROM quarterly_batches
    UNION ALL BY NAME
    SELECT 0 AS since, * FROM income_statement
    JOIN balance_sheet USING (ticker, year) JOIN cash_flow USING (ticker, year) JOIN market_data USING (ticker, year)
), steps AS (
    SELECT DISTINCT since AS step, load_end FROM versions
), in_force AS (
    SELECT step, versions.* EXCLUDE (since, load_end) FROM steps JOIN versions ON since <= step
    QUALIFY since = max(since) OVER (PARTITION BY step, ticker, year)
), inputs AS (
    SELECT
        step, ticker, year,
        list_value(*COLUMNS(* EXCLUDE (step, ticker, year))) AS amounts,
        1.2e0 * (working_capital / total_assets) + 1.4e0 * (retained_earnings / total_assets)
            + 3.3e0 * (ebit / total_assets)
            + 0.6e0 * if(total_liabilities = 0, 0, coalesce(market_cap, 0) / total_liabilities)
            + revenue / total_assets AS z,
        if(revenue = 0, 0, net_income / revenue) AS margin,
        net_income / total_assets AS roa,
        if(current_liabilities = 0, 0, current_assets / current_liabilities) AS cover,
        if(revenue = 0, 0, free_cash_flow / revenue) AS fcf,
        revenue / total_assets AS turnover,
        if(shareholders_equity = 0, 0, total_liabilities / shareholders_equity) AS leverage
    FROM in_force WHERE total_assets > 0
), scaled AS (
    SELECT
        *, min(value) OVER pooled AS lo, max(value) OVER pooled AS hi,
        if(hi = lo, 50, 100 * (value - lo) / (hi - lo)) AS n
    FROM inputs UNPIVOT (value FOR metric IN (z, margin, roa, cover, fcf, turnover, leverage))
    WINDOW pooled AS (PARTITION BY step, metric)
), scores AS (
    SELECT
        step, ticker, year, amounts,
        list([lo, hi] ORDER BY metric) AS bounds,
        max(value) FILTER (metric = 'z') AS z_score,
        sum(CASE WHEN metric = 'z' THEN 0.4e0 * n WHEN metric IN ('margin', 'roa') THEN 0.35e0 * 0.5e0 * n
                 WHEN metric IN ('cover', 'fcf') THEN 0.2e0 * 0.5e0 * n WHEN metric = 'turnover' THEN 0.15e0 * 0.6e0 * n
                 ELSE 0.15e0 * (100 - n) END) AS composite_score
    FROM scaled GROUP BY step, ticker, year, amounts
), compared AS (
    SELECT
        step, ticker, year,
        CASE WHEN earlier.bounds IS NULL THEN 'added' WHEN later.bounds IS NULL THEN 'stale'
             WHEN earlier.amounts IS DISTINCT FROM later.amounts THEN 'restated'
             WHEN earlier.bounds <> later.bounds THEN 'rescaled' END AS cause,
        coalesce(later.z_score, earlier.z_score) AS z_score,
        coalesce(later.composite_score, earlier.composite_score) AS composite_score
    FROM scores AS later
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM scores) AS earlier USING (step, ticker, year)
)
SELECT
    load_end, ticker, year, cause, z_score, composite_score,
    100 / (1 + exp(0.1e0 * (composite_score - 50))) AS distress_probability
FROM compared JOIN steps USING (step)
WHERE step > 0 AND cause IS NOT NULL
