-- uses: unified_estimates, benchmark_accuracy, subgenre_rpd, app_sub_genres, market_countries
WITH sums AS (
    SELECT unified_app_id, country, os, month, market, sum(downloads)::BIGINT AS downloads,
           sum(revenue_cents) / 100 AS estimate_usd
    FROM unified_estimates LEFT JOIN market_countries USING (country)
    WHERE downloads > 0
    GROUP BY ALL
), actuals AS (
    SELECT unified_app_id, market, month, arg_min(actual_usd, product_code) AS actual_usd
    FROM benchmark_accuracy GROUP BY ALL
)
SELECT unified_app_id, u.country, os, month, downloads, estimate_usd,
       downloads * median_rpd AS synth_usd,
       coalesce((estimate_usd / 0.6 + synth_usd / 0.8) / (1 / 0.6 + 1 / 0.8), estimate_usd)
           AS best_estimate_usd,
       CASE WHEN estimate_usd <= 0 OR synth_usd IS NULL THEN 'LOW'
            WHEN abs(estimate_usd - synth_usd) / greatest(estimate_usd, synth_usd) < 0.2 THEN 'HIGH'
            WHEN abs(estimate_usd - synth_usd) / greatest(estimate_usd, synth_usd) < 0.5 THEN 'MEDIUM'
            ELSE 'LOW' END AS confidence,
       actual_usd,
       (estimate_usd - actual_usd) / nullif(actual_usd, 0) * 100 AS estimate_variance_pct,
       (synth_usd - actual_usd) / nullif(actual_usd, 0) * 100 AS synth_variance_pct
FROM sums u
LEFT JOIN actuals USING (unified_app_id, market, month)
LEFT JOIN app_sub_genres a USING (unified_app_id)
LEFT JOIN rule_sets p ON p.kind = 'primary' AND p.market = u.market
LEFT JOIN subgenre_rpd s
  ON s.sub_genre = a.sub_genre AND s.country = if(u.market IS NULL, u.country, p.maps_to)
