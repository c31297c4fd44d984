-- uses: current_estimates
SELECT app_id, country, os, period_date AS month, downloads, revenue_cents
FROM current_estimates
WHERE granularity = 'monthly'
