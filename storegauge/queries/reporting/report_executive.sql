-- uses: game_scorecard
SELECT product_name, market, genre, count(*) FILTER (opportunity = 'HIGH') AS high_months,
       avg(gross_usd) AS avg_gross_usd, avg(share_pct) AS avg_share_pct, avg(hhi_top10) AS avg_hhi,
       avg(tam_growth_3m) * 100 AS avg_growth_pct,
       CASE WHEN bool_or(concentration_tier = 'HIGH') THEN 'HIGH'
            ELSE max(concentration_tier) END AS top_concentration
FROM game_scorecard
GROUP BY ALL
