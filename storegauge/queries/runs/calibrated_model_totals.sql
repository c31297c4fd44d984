-- uses: mapping_name_mismatches, iap_sensitivity, high_variance_games, rpd_benchmark, portfolio_summary, run_opportunity_models
SELECT table_name, row_count, coalesce(control_total, 0) AS control_total
FROM (
    SELECT * FROM run_opportunity_models
    UNION ALL SELECT 'mapping_name_mismatches', count(*), sum(chart_rank) FROM mapping_name_mismatches
    UNION ALL SELECT 'iap_sensitivity', count(*), sum(implied_iap_pct) FROM iap_sensitivity
    UNION ALL SELECT 'benchmark_accuracy', count(*), sum(actual_usd) FROM benchmark_accuracy
    UNION ALL SELECT 'high_variance_games', count(*), sum(months) FROM high_variance_games
    UNION ALL SELECT 'rpd_model', count(*), sum(revenue_usd) FROM rpd_model
    UNION ALL SELECT 'rpd_benchmark', count(*), sum(best_estimate_usd) FROM rpd_benchmark
    UNION ALL
    SELECT 'download_triangulation', count(*), sum(best_estimate_usd) FROM download_triangulation
    UNION ALL SELECT 'calibration_weighted', count(*), sum(calibration_factor) FROM calibration_weighted
    UNION ALL SELECT 'composite_benchmark', count(*), sum(composite_mid_usd) FROM composite_benchmark
    UNION ALL SELECT 'market_share', count(*), sum(share_pct) FROM market_share
    UNION ALL SELECT 'portfolio_summary', count(*), sum(iap_usd) FROM portfolio_summary
    UNION ALL SELECT 'genre_concentration', count(*), sum(hhi_top10) FROM genre_concentration
)
