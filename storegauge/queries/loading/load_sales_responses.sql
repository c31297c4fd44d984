-- uses: landed_records
WITH latest AS (
    SELECT * FROM landed_records
    WHERE endpoint = 'sales' AND app_id IS NOT NULL AND country IS NOT NULL
      AND record_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, country, os, record_date, granularity
                               ORDER BY response_id DESC, record_no DESC) = 1
), fields AS (
    SELECT *,
           r -> ['units', 'downloads', 'iu', 'au', 'u', 'revenue', 'revenue_cents', 'ir', 'ar', 'r']
               AS raw,
           [try_cast(regexp_extract(v ->> '$', '^-?\d+(\.\d+)?$') AS DECIMAL(28, 10)) FOR v IN raw]
               AS parsed
    FROM latest
), amounts AS (
    SELECT *,
           [CASE WHEN parsed[i] <> 0 OR json_type(raw[i]) = 'VARCHAR' THEN
                CASE WHEN i > 5 AND json_type(raw[i]) NOT LIKE '%BIGINT' THEN trunc(parsed[i] * 100)
                     ELSE parsed[i] END
            END FOR i IN range(1, 11)] AS a
    FROM fields
)
SELECT app_id, country, os, record_date AS period_date, granularity,
       trunc(coalesce(a[1], a[2], list_sum(a[3:5]), 0))::BIGINT AS downloads,
       coalesce(a[6], a[7], list_sum(a[8:10]), 0)::BIGINT AS revenue_cents, 'api' AS origin
FROM amounts
