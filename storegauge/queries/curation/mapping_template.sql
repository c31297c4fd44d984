SELECT DISTINCT product_code, product_name, '' AS unified_app_id
FROM company_games g
WHERE coalesce(g.unified_app_id, '') = ''
