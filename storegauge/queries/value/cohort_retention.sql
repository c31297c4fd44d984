-- uses: app_category
WITH cohorts AS (
    SELECT category, country, os, cohort_date AS cohort_month,
           [list_avg([avg(retention_d1), avg(retention_d7)]),
            list_avg([avg(retention_d30), avg(retention_m1)]),
            list_avg([avg(retention_d90), avg(retention_m3)])] AS percents,
           count(DISTINCT app_id) AS cohort_size
    FROM app_retention
    JOIN app_category USING (app_id)
    JOIN (SELECT DISTINCT app_id, country, period_date AS cohort_date FROM app_estimates)
        USING (app_id, cohort_date)
    GROUP BY ALL
)
SELECT *
FROM (SELECT category, country, os, cohort_month, unnest([0, 1, 3]) AS period,
             unnest(percents) AS retention_pct, cohort_size
      FROM cohorts)
WHERE retention_pct IS NOT NULL
