-- uses: dump_records, load_app_catalog
WITH variants AS (
    SELECT cell['app_id'] AS app_id, cell['country'] AS country, cell['os'] AS os,
           cell['unified_app_id'] AS unified_app_id, cell['publisher_name'] AS publisher_name,
           try_cast(regexp_extract(cell['release_date'], '^\d{4}-\d\d-\d\d') AS DATE) AS release_date,
           cell['icon_url'] AS icon_url
    FROM dump_records
    WHERE kind = 'variants' AND app_id IS NOT NULL AND country IS NOT NULL AND os IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, country, os ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT app_id, country, os, unified_app_id, app_name, publisher_name, genre AS category_id,
       release_date, icon_url
FROM variants LEFT JOIN load_app_catalog USING (unified_app_id)
