-- uses: landed_records
WITH newest AS (
    SELECT * FROM landed_records
    WHERE endpoint = 'public_charts' AND app_id IS NOT NULL AND request_country IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY upper(request_country), request_date)
)
SELECT upper(request_country) AS country, request_date AS chart_date, app_id,
       'grossing' AS chart_type, record_no AS chart_rank,
       coalesce(if(path = '$.feed.entry', r ->> '$."im:name".label', r ->> 'name'), '') AS app_name,
       coalesce(if(path = '$.feed.entry', r ->> '$."im:artist".label', r ->> 'artistName'), '')
           AS publisher_name
FROM newest
QUALIFY row_number() OVER (PARTITION BY response_id, app_id ORDER BY record_no) = 1
