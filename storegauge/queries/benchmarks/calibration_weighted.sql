-- uses: benchmark_ratios, best_grossing_rank
WITH weighted AS (
    SELECT genre, market, ratio, if(month >= max(month) OVER () - INTERVAL 6 MONTH, 2, 1) AS weight,
           CASE WHEN NOT EXISTS (SELECT 1 FROM best_grossing_rank) THEN 'all'
                WHEN best_rank <= 10 THEN 'top10' WHEN best_rank <= 50 THEN 'top50'
                WHEN best_rank <= 100 THEN 'top100' ELSE 'longtail' END AS rank_bucket
    FROM benchmark_ratios LEFT JOIN best_grossing_rank USING (unified_app_id, market, month)
    WHERE period >= 2 AND abs(variance_pct) <= 200
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY genre, market, rank_bucket ORDER BY ratio) AS reached,
           sum(weight) OVER (PARTITION BY genre, market, rank_bucket) AS total
    FROM weighted
)
SELECT genre, market, rank_bucket, count(*) AS sample_size,
       sum(ratio * weight) / sum(weight) AS calibration_factor,
       min(ratio) FILTER (reached * 1000 >= total * 25) AS interval_low,
       min(ratio) FILTER (reached * 1000 >= total * 975) AS interval_high
FROM running
GROUP BY ALL
HAVING sample_size >= 2
