-- uses: calendar_revenue, market_estimates
SELECT product_code, market, coalesce(lower(trim(genre, ' ')), '') AS genre_key, configured_rate,
       gross_usd, estimate_usd, estimate_usd / gross_usd AS implied_rate
FROM calendar_revenue JOIN market_estimates USING (unified_app_id, market, month)
WHERE estimate_usd IS NOT NULL
