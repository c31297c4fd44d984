-- uses: calendar_revenue, market_estimates
SELECT c.product_code, c.market, c.month, c.product_name, c.genre, c.unified_app_id, period,
       iap_pct, estimate_usd, actual_usd,
       (estimate_usd - actual_usd) / nullif(actual_usd, 0) * 100 AS variance_pct,
       CASE WHEN variance_pct IS NULL THEN 'Unknown'
            WHEN round(abs(variance_pct), 1) < 15 THEN 'Accurate'
            WHEN round(abs(variance_pct), 1) < 40 THEN 'Acceptable'
            ELSE 'Unreliable' END AS accuracy_tier
FROM calendar_revenue c
JOIN market_estimates USING (unified_app_id, market, month)
JOIN company_games g ON g.product_code = c.product_code AND g.market = c.market
WHERE estimate_usd IS NOT NULL AND c.month <= coalesce(benchmark_valid_to, c.month)
