-- uses: feed_company_years, fetched_market_caps
SELECT feed_company_years.*, coalesce(market_cap, 0) AS market_cap
FROM feed_company_years LEFT JOIN fetched_market_caps USING (fetch_id)
