-- uses: current_estimates, load_sales_responses
SELECT * FROM load_sales_responses
UNION ALL
SELECT * EXCLUDE (load_id)
FROM current_estimates
ANTI JOIN load_sales_responses USING (app_id, country, os, period_date, granularity)
