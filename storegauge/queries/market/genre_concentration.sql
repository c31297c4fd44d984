-- uses: monthly_estimates, app_category
WITH apps AS (
    SELECT category, country, month, app_id, app_name, sum(revenue_cents) AS cents
    FROM monthly_estimates JOIN app_category USING (app_id)
    WHERE revenue_cents > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category, country, month ORDER BY cents DESC, app_id)
               AS place
    FROM apps
)
SELECT category, country, month, sum(cents) / 100 AS genre_tam_usd, count(*) AS app_count,
       sum(cents) FILTER (place <= 1) / sum(cents) * 100 AS top1_share_pct,
       sum(cents) FILTER (place <= 5) / sum(cents) * 100 AS top5_share_pct,
       sum(cents) FILTER (place <= 10) / sum(cents) * 100 AS top10_share_pct,
       sum(cents * cents) FILTER (place <= 10) / (sum(cents) * sum(cents)) AS hhi_top10,
       CASE WHEN hhi_top10 > 0.25 THEN 'HIGH' WHEN hhi_top10 > 0.10 THEN 'MEDIUM'
            ELSE 'LOW' END AS concentration_tier,
       min(app_id) FILTER (place = 1) AS top1_app_id,
       min(app_name) FILTER (place = 1) AS top1_app_name
FROM ranked
GROUP BY category, country, month
