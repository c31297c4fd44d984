-- uses: cohort_retention
SELECT category, country, os, period, avg(c.retention_pct) AS retention_pct,
       avg(c.retention_pct) / 100 AS retention_rate, count(*) AS cohorts
FROM cohort_retention c
GROUP BY ALL
