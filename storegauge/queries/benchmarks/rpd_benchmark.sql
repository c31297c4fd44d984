-- uses: benchmark_accuracy, market_estimates, subgenre_rpd, app_sub_genres
SELECT product_code, b.market, month, b.estimate_usd, actual_usd, variance_pct,
       downloads * median_rpd AS rpd_estimate_usd,
       (rpd_estimate_usd - actual_usd) / actual_usd * 100 AS rpd_variance_pct,
       CASE WHEN rpd_variance_pct IS NULL THEN 'Unknown'
            WHEN round(abs(rpd_variance_pct), 1) < 15 THEN 'Accurate'
            WHEN round(abs(rpd_variance_pct), 1) < 40 THEN 'Acceptable'
            ELSE 'Unreliable' END AS accuracy_tier,
       coalesce((b.estimate_usd / 0.5 + rpd_estimate_usd / 0.4) / (1 / 0.5 + 1 / 0.4), b.estimate_usd)
           AS best_estimate_usd
FROM benchmark_accuracy b
JOIN market_estimates USING (unified_app_id, market, month)
LEFT JOIN app_sub_genres a USING (unified_app_id)
LEFT JOIN rule_sets p ON p.kind = 'primary' AND p.market = b.market
LEFT JOIN subgenre_rpd s ON s.sub_genre = a.sub_genre AND s.country = p.maps_to
WHERE actual_usd > 0
