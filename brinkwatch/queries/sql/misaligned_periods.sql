-- uses: usable_items
WITH delivered AS (
    SELECT ticker, fetch_id, statement, period_end, count(DISTINCT item_id) AS n_items FROM usable_items GROUP BY ALL
), nearest AS (
    SELECT other.*, income.period_end AS nearest_income_end, (other.period_end - income.period_end)::INTEGER AS days_off
    FROM delivered AS other
    LEFT JOIN (SELECT * FROM delivered WHERE statement = 'income') AS income USING (ticker, fetch_id)
    WHERE other.statement <> 'income'
    QUALIFY row_number() OVER (
        PARTITION BY other.ticker, other.fetch_id, other.statement, other.period_end
        ORDER BY abs(days_off), nearest_income_end
    ) = 1
)
SELECT * FROM nearest WHERE days_off IS DISTINCT FROM 0
