-- uses: benchmark_accuracy
SELECT product_code, market, month, product_name, unified_app_id,
       (SELECT min(app_name) FROM app_listings l WHERE l.unified_app_id = b.unified_app_id)
           AS app_name,
       estimate_usd, actual_usd, variance_pct, accuracy_tier, count(*) OVER title AS months,
       count(*) FILTER (accuracy_tier = 'Unreliable') OVER title AS unreliable_months,
       min(variance_pct) OVER title AS min_variance_pct,
       max(variance_pct) OVER title AS max_variance_pct
FROM benchmark_accuracy b
WINDOW title AS (PARTITION BY product_name)
