-- uses: game_scorecard
SELECT *,
       (SELECT max(period_date) FROM current_estimates WHERE revenue_cents > 0) AS latest_revenue_date,
       (SELECT count(*) FROM genre_concentration) AS concentration_rows,
       (SELECT count(*) FROM game_scorecard) AS game_scorecard_rows,
       (SELECT count(*) FROM forecast_calibrated) AS forecast_rows,
       (SELECT count(*) FROM ltv_from_rpd) AS ltv_rows
FROM (SELECT count(*) AS games, count(*) FILTER (unified_app_id <> '') AS mapped_games,
             mapped_games / nullif(games, 0) * 100 AS mapped_pct
      FROM company_games),
     (SELECT count(*) AS share_rows, count(share_pct) AS rows_with_share,
             count(*) - count(category_usd) AS rows_without_denominator,
             count(category_usd) FILTER (share_pct IS NULL) AS nulled_shares
      FROM market_share)
