-- uses: competitor_revenue, calendar_revenue, rated_games, market_countries
WITH releases AS (
    SELECT unified_app_id, market, date_trunc('month', min(release_date))::DATE AS launch_month
    FROM app_listings JOIN market_countries USING (country)
    GROUP BY ALL
), rivals AS (
    SELECT unified_app_id, market, category, sum(estimate_usd) AS rival_usd
    FROM competitor_revenue JOIN releases USING (unified_app_id, market)
    WHERE date_diff('month', launch_month, month) BETWEEN 0 AND 3
      AND launch_month BETWEEN '2022-01-01' AND '2025-10-01'
    GROUP BY ALL
), starts AS (
    SELECT product_code, market, category, date_trunc('month', min(ob_date))::DATE AS launch_month
    FROM launch_revenue JOIN rated_games USING (product_code, market)
    GROUP BY ALL
), own AS (
    SELECT product_code, market, category, launch_month, sum(actual_usd) AS launch_usd
    FROM calendar_revenue JOIN starts USING (product_code, market)
    WHERE date_diff('month', launch_month, month) BETWEEN 0 AND 3
      AND launch_month BETWEEN '2022-01-01' AND '2025-10-01'
    GROUP BY ALL
)
SELECT product_code, market, category, launch_month, launch_usd, count(rival_usd) AS rivals,
       median(rival_usd) AS rival_median_usd, avg((rival_usd < launch_usd)::INT) * 100 AS beaten_pct
FROM own LEFT JOIN rivals USING (market, category)
GROUP BY product_code, market, category, launch_month, launch_usd
