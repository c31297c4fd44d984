-- uses: market_countries
SELECT unified_app_id, market, date_trunc('month', chart_date)::DATE AS month,
       min(chart_rank) AS best_rank, count(*) AS chart_entries
FROM chart_ranks JOIN app_listings USING (app_id, country, os) JOIN market_countries USING (country)
WHERE chart_rank IS NOT NULL AND chart_type LIKE '%grossing%' AND unified_app_id <> ''
GROUP BY ALL
