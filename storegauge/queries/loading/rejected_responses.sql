-- uses: landed_records
SELECT DISTINCT response_id, endpoint, os, country, app_id, request_date, http_status,
       granularity, chart_type, category_id,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(trim(body, ' '), '') = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'no_records' END AS problem
FROM api_responses ANTI JOIN landed_records USING (response_id)
