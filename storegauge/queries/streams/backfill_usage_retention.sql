-- uses: load_active_users, backfilled_retention
WITH usage AS (
    SELECT app_id, os, count(*) AS n,
           (sum(active_users) FILTER (time_period = 'month'))::BIGINT AS monthly_users
    FROM load_active_users GROUP BY ALL
), cohorts AS (
    SELECT app_id, os, count(*) AS n, avg(retention_d1) AS mean_d1, max(cohort_date) AS last_cohort
    FROM backfilled_retention GROUP BY ALL
)
SELECT app_id, os, coalesce(usage.n, 0) AS usage_rows, monthly_users,
       coalesce(cohorts.n, 0) AS retention_rows, mean_d1, last_cohort
FROM usage FULL JOIN cohorts USING (app_id, os)
