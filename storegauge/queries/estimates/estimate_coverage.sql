-- uses: monthly_estimates, app_category
WITH loads AS (
    SELECT app_id, country, os, period_date AS month, count(DISTINCT load_id) AS loads
    FROM app_estimates WHERE granularity = 'monthly' GROUP BY ALL
)
SELECT country, month, count(*) AS row_count, count(DISTINCT m.app_id) AS app_count,
       count(*) FILTER (m.revenue_cents > 0) AS earning_rows,
       count(*) FILTER (loads > 1) AS restated_rows,
       sum(greatest(m.revenue_cents, 0))::BIGINT AS revenue_cents,
       sum(if(l.app_id IS NULL, greatest(m.revenue_cents, 0), 0))::BIGINT AS unlisted_cents,
       sum(if(category IS NULL, greatest(m.revenue_cents, 0), 0))::BIGINT AS uncategorized_cents
FROM monthly_estimates m
JOIN loads USING (app_id, country, os, month)
LEFT JOIN app_listings l USING (app_id, country, os)
LEFT JOIN app_category USING (app_id)
GROUP BY country, month
