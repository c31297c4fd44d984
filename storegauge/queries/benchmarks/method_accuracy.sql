-- uses: rpd_benchmark, composite_benchmark
SELECT method, market, count(*) AS sample_size, median(variance_pct) AS median_bias_pct,
       median(abs(variance_pct)) AS median_error_pct,
       avg((accuracy_tier = 'Accurate')::INT) * 100 AS accurate_pct,
       avg((accuracy_tier = 'Unreliable')::INT) * 100 AS unreliable_pct
FROM (
    SELECT 'vendor' AS method, market, variance_pct, accuracy_tier FROM benchmark_accuracy
    UNION ALL SELECT 'downloads', market, rpd_variance_pct, accuracy_tier FROM rpd_benchmark
    UNION ALL SELECT 'composite', market, variance_pct, accuracy_tier FROM composite_benchmark
)
WHERE accuracy_tier <> 'Unknown'
GROUP BY ALL
