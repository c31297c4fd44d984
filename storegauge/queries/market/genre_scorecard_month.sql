-- uses: category_app_signals, ltv_from_active_users, early_retention
WITH totals AS (
    SELECT kind, category_id AS category, country, os, period_date AS month,
           revenue_cents / 100 AS usd
    FROM market_totals
    WHERE granularity = 'monthly' AND period_date = DATE '2026-01-01'
), stores AS (
    SELECT country, os, sum(usd) AS tam_usd FROM totals WHERE kind = 'store' GROUP BY ALL
), worth AS (
    SELECT category, country, os, max(arpdau) AS arpdau, max(ltv_usd) FILTER (period <= 1) AS ltv_30,
           max(ltv_usd) FILTER (period <= 3) AS ltv_90
    FROM ltv_from_active_users
    GROUP BY ALL
)
SELECT category, country, os, tam_usd, usd AS genre_tam_usd,
       usd / nullif(tam_usd, 0) AS revenue_share, revenue_share ** 2 AS hhi_score,
       top10_revenue_usd, avg_rating, num_advertisers, arpdau, ltv_30, ltv_90, d1_retention,
       d30_retention,
       CASE WHEN revenue_share > 0.10 AND hhi_score < 0.25 AND arpdau > median(arpdau) OVER ()
                THEN 'HIGH'
            WHEN revenue_share < 0.02 OR hhi_score > 0.5 THEN 'LOW'
            ELSE 'MEDIUM' END AS opportunity
FROM totals
JOIN stores USING (country, os)
LEFT JOIN category_app_signals USING (category, country, os, month)
LEFT JOIN worth USING (category, country, os)
LEFT JOIN early_retention USING (category, country, os)
WHERE kind = 'genre'
