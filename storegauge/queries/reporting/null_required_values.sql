WITH nulls(table_name, column_name, key_values) AS (
    SELECT 'app_estimates', unnest(list_filter(
               [if(downloads IS NULL, 'downloads', NULL),
                if(revenue_cents IS NULL, 'revenue_cents', NULL)], lambda name: name IS NOT NULL)),
           [app_id, country, os, period_date::VARCHAR, granularity]
    FROM app_estimates
    UNION ALL
    SELECT 'app_catalog', 'app_name', [unified_app_id] FROM app_catalog WHERE app_name IS NULL
    UNION ALL
    SELECT 'company_games', 'product_name', [product_code, market]
    FROM company_games WHERE product_name IS NULL
    UNION ALL
    SELECT 'company_games', 'genre', [product_code, market] FROM company_games WHERE genre IS NULL
)
SELECT *, count(*) AS row_count FROM nulls GROUP BY ALL
