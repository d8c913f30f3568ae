-- uses: metric_values
SELECT
    metric,
    min(value) AS min_value,
    first(ticker ORDER BY value, ticker, year) AS min_ticker,
    first(year ORDER BY value, ticker, year) AS min_year,
    max(value) AS max_value,
    first(ticker ORDER BY value DESC, ticker, year) AS max_ticker,
    first(year ORDER BY value DESC, ticker, year) AS max_year
FROM metric_values
GROUP BY metric
