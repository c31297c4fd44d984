-- uses: benchmark_ratios
SELECT genre, market, median(ratio) AS calibration_factor, avg(ratio) AS mean_factor,
       count(*) AS sample_size
FROM benchmark_ratios
GROUP BY ALL
HAVING sample_size >= 2
