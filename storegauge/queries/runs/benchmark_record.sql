-- uses: benchmark_accuracy
SELECT count(*) AS row_count, count(DISTINCT (product_code, market)) AS game_count,
       avg((accuracy_tier = 'Accurate')::INT) * 100 AS accurate_pct,
       avg((accuracy_tier = 'Unreliable')::INT) * 100 AS unreliable_pct,
       median(abs(variance_pct)) AS median_abs_variance_pct
FROM benchmark_accuracy
