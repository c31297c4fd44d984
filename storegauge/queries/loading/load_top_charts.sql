-- uses: landed_records
WITH loaded AS (
    SELECT app_id, request_country AS country, os, request_date AS chart_date, chart_type,
           category_id, arg_max(record_no, (response_id, -record_no)) AS chart_rank
    FROM landed_records
    WHERE endpoint = 'top_charts' AND app_id IS NOT NULL AND request_country IS NOT NULL
      AND chart_type IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, true AS is_loaded FROM loaded
UNION ALL BY NAME
SELECT *, false AS is_loaded
FROM chart_ranks ANTI JOIN loaded USING (app_id, country, os, chart_date, chart_type, category_id)
