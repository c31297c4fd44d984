-- uses: rpd_benchmark, genre_scorecard_month
SELECT table_name, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'rpd_model' AS table_name, count(*) AS row_count, sum(revenue_usd) AS total FROM rpd_model
    UNION ALL SELECT 'benchmark_accuracy', count(*), sum(actual_usd) FROM benchmark_accuracy
    UNION ALL SELECT 'rpd_benchmark', count(*), sum(best_estimate_usd) FROM rpd_benchmark
    UNION ALL SELECT 'cohort_retention', count(*), sum(retention_pct) FROM cohort_retention
    UNION ALL SELECT 'ltv_from_active_users', count(*), sum(ltv_usd) FROM ltv_from_active_users
    UNION ALL SELECT 'genre_scorecard_month', count(*), sum(genre_tam_usd) FROM genre_scorecard_month
)
