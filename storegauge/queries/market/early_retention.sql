-- uses: retention_curve
SELECT category, country, os, max(retention_pct) FILTER (period = 0) AS d1_retention,
       max(retention_pct) FILTER (period = 1) AS d30_retention
FROM retention_curve
GROUP BY ALL
