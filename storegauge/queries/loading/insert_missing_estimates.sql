-- uses: current_estimates, load_monthly_estimates
SELECT * EXCLUDE (load_id), false AS is_new FROM current_estimates
UNION ALL
SELECT *, true
FROM load_monthly_estimates
ANTI JOIN current_estimates USING (app_id, country, os, period_date, granularity)
