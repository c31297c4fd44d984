-- uses: ltv_from_rpd, genre_scorecard, forecast_calibrated, game_scorecard
SELECT table_name, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 'ltv_from_rpd' AS table_name, count(*) AS row_count, sum(ltv_usd) AS total FROM ltv_from_rpd
    UNION ALL SELECT 'genre_scorecard', count(*), sum(genre_tam_usd) FROM genre_scorecard
    UNION ALL SELECT 'forecast_calibrated', count(*), sum(revenue_mid_usd) FROM forecast_calibrated
    UNION ALL SELECT 'game_scorecard', count(*), sum(forecast_mid_usd) FROM game_scorecard
)
