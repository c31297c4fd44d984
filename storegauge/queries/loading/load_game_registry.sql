-- uses: performance_lines
WITH games AS (
    SELECT DISTINCT product_code, market,
           regexp_extract(product_code, '^[\pL\pN_]+ *:(.+)$', 1) AS title
    FROM performance_lines
)
SELECT product_code, games.market,
       CASE WHEN title = '' THEN product_code
            ELSE trim(regexp_replace(trim(title, ' '), '-(VN|ID|TH|PH|SM|MY|TW|Glob|Global)$', ''), ' ')
       END AS product_name,
       coalesce(r.maps_to, '') AS primary_country
FROM games LEFT JOIN rule_sets r ON r.kind = 'primary' AND r.market = games.market
