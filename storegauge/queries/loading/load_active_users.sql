-- uses: record_numbers
WITH counts AS (
    SELECT app_id, coalesce(country, '') AS country, os, record_date AS period_date,
           unnest(['day', 'week', 'month']) AS time_period,
           unnest([number['dau'], number['wau'], coalesce(number['mau'], number['active_users'])])
               AS users,
           response_id, record_no
    FROM record_numbers
    WHERE endpoint = 'active_users' AND record_date IS NOT NULL
)
SELECT app_id, country, os, period_date, time_period,
       trunc(arg_max(users, (response_id, record_no)))::BIGINT AS active_users
FROM counts
WHERE users IS NOT NULL
GROUP BY ALL
