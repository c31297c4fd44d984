-- uses: monthly_estimates, load_active_users, retention_curve
WITH segments AS (
    SELECT category_id AS category, country, os,
           avg(revenue_cents / 100) / avg(active_users) / 30 AS arpdau
    FROM monthly_estimates
    JOIN load_active_users USING (app_id, country, os)
    JOIN app_listings USING (app_id, country, os)
    WHERE period_date = month AND time_period = 'month' AND revenue_cents > 0 AND active_users > 0
    GROUP BY ALL
)
SELECT category, country, os, period, arpdau, retention_pct,
       sum(arpdau * 30 * retention_rate) OVER (PARTITION BY category, country, os ORDER BY period)
           AS ltv_usd
FROM segments JOIN retention_curve USING (category, country, os)
