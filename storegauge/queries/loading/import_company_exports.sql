-- uses: load_game_registry, load_launch_revenue, load_taxonomy_changes
SELECT 'revenue' AS table_name, market, count(*) AS row_count,
       count(DISTINCT product_code) AS id_count, sum(grand_total) AS gross_usd
FROM load_launch_revenue GROUP BY market
UNION ALL
SELECT 'games', coalesce(market, ''), count(*), count(DISTINCT product_code), NULL
FROM load_game_registry GROUP BY 2
UNION ALL
SELECT 'taxonomy', 'all', count(*), count(DISTINCT unified_id), NULL
FROM load_taxonomy_changes HAVING count(*) > 0
