-- uses: load_active_users, monthly_estimates, app_category
WITH audiences AS (
    SELECT app_id, country, os, period_date AS month, category, active_users AS mau
    FROM load_active_users JOIN app_category USING (app_id)
    WHERE time_period = 'month' AND active_users > 0
), daily AS (
    SELECT app_id, country, os, period_date AS month, active_users AS dau
    FROM load_active_users
    WHERE time_period = 'day'
), ranked AS (
    SELECT a.*, dau / a.mau AS stickiness, a.mau / earlier.mau - 1 AS mau_growth, revenue_cents,
           if(revenue_cents IS NULL, NULL, rank() OVER (rivals ORDER BY a.mau DESC)) AS user_rank,
           if(revenue_cents IS NULL, NULL, rank() OVER (rivals ORDER BY revenue_cents DESC))
               AS revenue_rank
    FROM audiences a
    LEFT JOIN daily USING (app_id, country, os, month)
    LEFT JOIN monthly_estimates USING (app_id, country, os, month)
    LEFT JOIN audiences earlier ON earlier.app_id = a.app_id AND earlier.country = a.country
                               AND earlier.os = a.os AND earlier.month = a.month - INTERVAL 1 MONTH
    WINDOW rivals AS (PARTITION BY a.category, a.country, a.os, a.month, revenue_cents IS NULL)
)
SELECT *, revenue_rank - user_rank AS rank_gap FROM ranked
