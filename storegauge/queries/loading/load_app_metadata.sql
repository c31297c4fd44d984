-- uses: record_numbers
WITH loaded AS (
    SELECT app_id, request_country AS country, os, r ->> 'unified_app_id' AS unified_app_id,
           r ->> 'name' AS app_name, r ->> 'publisher_name' AS publisher_name,
           coalesce(r ->> 'publisher_id', '') AS publisher_id,
           coalesce(r ->> 'category_id', '') AS category_id,
           try_cast(regexp_extract(r ->> 'release_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
           r ->> 'icon_url' AS icon_url, number['price'] AS price, number['rating'] AS rating,
           trunc(number['ratings_count'])::BIGINT AS ratings_count
    FROM record_numbers
    WHERE endpoint = 'app_metadata' AND request_country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, request_country, os ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT *, true AS is_loaded FROM loaded
UNION ALL BY NAME
SELECT *, false AS is_loaded FROM app_listings ANTI JOIN loaded USING (app_id, country, os)
