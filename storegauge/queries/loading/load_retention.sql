-- uses: record_numbers
SELECT app_id, os, record_date AS cohort_date,
       coalesce(number['est_retention_d1'], number['day_1'], number['d1']) AS retention_d1,
       coalesce(number['est_retention_d7'], number['day_7'], number['d7']) AS retention_d7,
       coalesce(number['est_retention_d30'], number['day_30'], number['d30']) AS retention_d30,
       coalesce(number['est_retention_d90'], number['day_90'], number['d90']) AS retention_d90,
       coalesce(number['est_retention_m1'], number['month_1'], number['m1']) AS retention_m1,
       coalesce(number['est_retention_m3'], number['month_3'], number['m3']) AS retention_m3
FROM record_numbers
WHERE endpoint = 'retention' AND record_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY app_id, os, record_date ORDER BY response_id DESC, record_no DESC) = 1
