-- uses: benchmark_ratios
WITH trained AS (
    SELECT genre, market, count(*) FILTER (month < DATE '2025-01-01') AS train_rows,
           if(train_rows >= 2, median(ratio) FILTER (month < DATE '2025-01-01'), 1) AS factor
    FROM benchmark_ratios
    GROUP BY genre, market
)
SELECT genre, market, train_rows, count(*) AS test_rows, factor AS calibration_factor,
       median(abs(estimate_usd - actual_usd) / actual_usd * 100) AS raw_error_pct,
       median(abs(estimate_usd * factor - actual_usd) / actual_usd * 100) AS calibrated_error_pct
FROM benchmark_ratios JOIN trained USING (genre, market)
WHERE month >= DATE '2025-01-01'
GROUP BY ALL
