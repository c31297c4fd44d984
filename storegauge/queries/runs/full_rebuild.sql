-- uses: load_app_listings, load_game_registry, load_launch_revenue, load_monthly_estimates, load_retention
WITH app_catalog AS (SELECT 1 AS entry_id, * FROM load_app_catalog),
app_listings AS (FROM load_app_listings),
launch_revenue AS (FROM load_launch_revenue),
app_retention AS (FROM load_retention),
fetched_totals AS MATERIALIZED (FROM ${load_market_totals} WHERE is_loaded),
fetched_ranks AS MATERIALIZED (FROM ${load_top_charts} WHERE is_loaded),
registered AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY product_code, market) AS game_id, product_code, product_name,
           market, NULL::VARCHAR AS unified_app_id, NULL::VARCHAR AS genre,
           NULL::DOUBLE AS iap_pct_override, NULL::DATE AS benchmark_valid_to
    FROM load_game_registry
),
mapped AS MATERIALIZED (
    WITH company_games AS (FROM registered)
    SELECT g.* REPLACE (m.unified_app_id AS unified_app_id)
    FROM registered g JOIN ${apply_mapping} m USING (game_id)
),
filled AS MATERIALIZED (
    WITH company_games AS (FROM mapped),
    app_estimates AS (SELECT *, 1 AS load_id FROM load_monthly_estimates)
    FROM (FROM app_estimates UNION ALL SELECT * EXCLUDE (outcome), 2 FROM ${gap_fill_load})
    QUALIFY load_id = max(load_id) OVER (PARTITION BY app_id, country, os, period_date)
)
FROM (
    WITH company_games AS (FROM mapped), app_estimates AS (FROM filled),
    market_totals AS (FROM fetched_totals), chart_ranks AS (FROM fetched_ranks),
    core AS MATERIALIZED (FROM ${run_core_analytics}),
    cleared AS MATERIALIZED (FROM ${games_without_denied}),
    calibrated AS MATERIALIZED (WITH company_games AS (FROM cleared) FROM ${run_calibrated_analytics})
    SELECT table_name, row_count FROM calibrated
    UNION ALL SELECT table_name, row_count FROM core ANTI JOIN calibrated USING (table_name)
    UNION ALL SELECT 'app_catalog', count(*) FROM app_catalog
    UNION ALL SELECT 'app_listings', count(*) FROM app_listings
    UNION ALL SELECT 'company_games', count(*) FROM company_games
    UNION ALL SELECT 'launch_revenue', count(*) FROM launch_revenue
    UNION ALL SELECT 'app_estimates', count(*) FROM app_estimates
    UNION ALL SELECT 'market_totals', count(*) FROM market_totals
    UNION ALL SELECT 'app_retention', count(*) FROM app_retention
    UNION ALL SELECT 'chart_ranks', count(*) FROM chart_ranks
)
