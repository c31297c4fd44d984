-- uses: mapping_template
WITH tokens AS (
    SELECT product_code, product_name,
           lower(unnest(regexp_extract_all(product_name, '[A-Za-z0-9]{3,}'))) AS token
    FROM mapping_template
), apps AS (
    SELECT DISTINCT unified_app_id, app_name, publisher_name, lower(app_name) AS lowered
    FROM app_listings
), matches AS (
    SELECT DISTINCT product_code, product_name, unified_app_id, app_name, publisher_name
    FROM tokens JOIN apps ON contains(lowered, token)
)
SELECT product_code, product_name,
       row_number() OVER (PARTITION BY product_code, product_name
                          ORDER BY app_name, unified_app_id, publisher_name)::INT AS candidate_no,
       unified_app_id, app_name, publisher_name
FROM matches
QUALIFY candidate_no <= 5
