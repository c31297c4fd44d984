SELECT app_id, country, os, period_date, granularity, coalesce(downloads, 0) AS downloads,
       coalesce(revenue_cents, 0) AS revenue_cents, origin, load_id
FROM app_estimates
QUALIFY row_number() OVER (
    PARTITION BY app_id, country, os, period_date, granularity ORDER BY load_id DESC) = 1
