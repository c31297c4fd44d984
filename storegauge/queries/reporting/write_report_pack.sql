-- uses: report_executive, report_data_quality, genre_scorecard, portfolio_summary
SELECT sheet_name, sheet_no, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'executive' AS sheet_name, 1 AS sheet_no, count(*) AS row_count, sum(high_months) AS total
    FROM report_executive
    UNION ALL
    SELECT 'games', 2, count(*), sum(portfolio_rank) FROM game_scorecard
    WHERE month >= (SELECT max(month) - INTERVAL 6 MONTH FROM game_scorecard)
    UNION ALL
    SELECT 'market_share', 3, count(*), sum(portfolio_rank) FROM market_share
    UNION ALL
    SELECT 'genres', 4, count(*), sum(genre_tam_usd) FROM genre_scorecard
    WHERE month >= (SELECT max(month) - INTERVAL 12 MONTH FROM genre_scorecard)
      AND country IN ('VN', 'TH', 'PH', 'ID', 'SG', 'MY', 'TW', 'HK')
    UNION ALL
    SELECT 'concentration', 5, count(*), sum(app_count) FROM genre_concentration
    WHERE month >= (SELECT max(month) - INTERVAL 6 MONTH FROM genre_concentration)
      AND country IN ('VN', 'TH', 'PH', 'ID', 'SG', 'MY', 'TW', 'HK')
    UNION ALL
    SELECT 'forecast', 6, count(*), sum(revenue_mid_usd) FROM forecast_calibrated
    UNION ALL
    SELECT 'portfolio', 7, count(*), sum(game_count) FROM portfolio_summary
    UNION ALL
    SELECT 'data_quality', 8, count(*), sum(games) FROM report_data_quality
)
