-- Each quote with a finite, positive market cap, once.
SELECT DISTINCT * FROM market_quotes WHERE isfinite(market_cap) AND market_cap > 0
