SELECT ticker, count(*) AS years_of_data, min(year) AS earliest_year, max(year) AS latest_year
FROM income_statement
GROUP BY ticker
