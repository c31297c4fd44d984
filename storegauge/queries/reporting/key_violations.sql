WITH keyed AS (
    SELECT 'app_estimates' AS table_name,
           [app_id, country, os, period_date::VARCHAR, granularity] AS key_values
    FROM app_estimates
    UNION ALL SELECT 'app_catalog', [unified_app_id] FROM app_catalog
    UNION ALL SELECT 'company_games', [product_code, market] FROM company_games
    UNION ALL SELECT 'launch_revenue', [product_code, market, ob_date::VARCHAR] FROM launch_revenue
)
SELECT table_name, key_values,
       if(list_count(key_values) < len(key_values), 'null_key', 'duplicate_key') AS problem,
       count(*) AS row_count
FROM keyed
GROUP BY table_name, key_values
HAVING row_count > 1 OR problem = 'null_key'
