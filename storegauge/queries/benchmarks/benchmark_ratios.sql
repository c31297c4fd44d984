-- uses: benchmark_accuracy
SELECT * REPLACE (coalesce(genre, 'Unknown') AS genre), actual_usd / estimate_usd AS ratio
FROM benchmark_accuracy
WHERE actual_usd > 0
