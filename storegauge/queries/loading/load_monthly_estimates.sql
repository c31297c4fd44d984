-- uses: dump_records
WITH typed AS (
    SELECT file_id, line_no, cell['app_id'] AS app_id, cell['country'] AS country, cell['os'] AS os,
           try_cast(regexp_extract(cell['month'], '^\d{4}-\d\d') || '-01' AS DATE) AS period_date,
           try_cast(regexp_extract(cell['downloads'], '^-?\d+(\.\d+)?$') AS DECIMAL(28, 10)) AS units,
           try_cast(regexp_extract(cell['revenue'], '^-?\d+(\.\d+)?$') AS DECIMAL(28, 10)) * 100 AS cents
    FROM dump_records
    WHERE kind = 'estimates'
)
SELECT app_id, country, os, period_date, 'monthly' AS granularity,
       coalesce(trunc(units), 0)::BIGINT AS downloads,
       coalesce(CASE WHEN abs(cents) % 2 = 0.5 THEN trunc(cents) ELSE round(cents) END, 0)::BIGINT
           AS revenue_cents,
       'file' AS origin
FROM typed
WHERE app_id IS NOT NULL AND country IS NOT NULL AND os IS NOT NULL AND period_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY app_id, country, os, period_date ORDER BY file_id DESC, line_no DESC) = 1
