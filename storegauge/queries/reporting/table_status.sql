SELECT *, row_count = 0 AS is_empty
FROM (
    SELECT 'landed_files' AS table_name, count(*) AS row_count FROM landed_files
    UNION ALL SELECT 'api_responses', count(*) FROM api_responses
    UNION ALL SELECT 'app_estimates', count(*) FROM app_estimates
    UNION ALL SELECT 'app_listings', count(*) FROM app_listings
    UNION ALL SELECT 'app_catalog', count(*) FROM app_catalog
    UNION ALL SELECT 'chart_ranks', count(*) FROM chart_ranks
    UNION ALL SELECT 'app_retention', count(*) FROM app_retention
    UNION ALL SELECT 'market_totals', count(*) FROM market_totals
    UNION ALL SELECT 'company_games', count(*) FROM company_games
    UNION ALL SELECT 'launch_revenue', count(*) FROM launch_revenue
    UNION ALL SELECT 'game_edits', count(*) FROM game_edits
    UNION ALL SELECT 'rule_sets', count(*) FROM rule_sets
)
