-- uses: benchmark_accuracy
SELECT product_name, market, genre, unified_app_id, count(*) AS months,
       count(*) FILTER (accuracy_tier = 'Accurate') AS accurate_months,
       count(*) FILTER (accuracy_tier = 'Unreliable') AS unreliable_months,
       median(variance_pct) AS median_variance_pct,
       median(abs(variance_pct)) AS median_abs_variance_pct,
       accurate_months = 0 AS likely_bad_mapping
FROM benchmark_accuracy
GROUP BY product_name, market, genre, unified_app_id
HAVING median_abs_variance_pct > 60
