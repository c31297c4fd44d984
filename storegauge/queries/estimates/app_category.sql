SELECT app_id, category_id AS category, app_name, unified_app_id
FROM app_listings
WHERE category_id NOT IN ('', 'NaN', '0')
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY country, os) = 1
