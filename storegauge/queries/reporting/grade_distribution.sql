-- uses: rpd_benchmark, composite_benchmark, genre_scorecard, game_scorecard
WITH grades AS (
    SELECT 'benchmark_accuracy' AS model_name, accuracy_tier AS grade FROM benchmark_accuracy
    UNION ALL SELECT 'rpd_benchmark', accuracy_tier FROM rpd_benchmark
    UNION ALL SELECT 'composite_benchmark', accuracy_tier FROM composite_benchmark
    UNION ALL SELECT 'download_triangulation', confidence FROM download_triangulation
    UNION ALL SELECT 'genre_scorecard', opportunity FROM genre_scorecard
    UNION ALL SELECT 'game_scorecard', opportunity FROM game_scorecard
)
SELECT model_name, grade, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) * 100 AS share_pct
FROM grades
GROUP BY model_name, grade
