-- uses: coverage_gap, current_estimates, load_sales_responses
WITH incoming AS (
    SELECT s.*
    FROM load_sales_responses s JOIN app_listings USING (app_id, country, os)
    WHERE granularity = 'monthly' AND country IN ('VN', 'TH', 'PH', 'ID', 'SG', 'MY')
      AND unified_app_id <> '' AND unified_app_id IN (SELECT unified_app_id FROM company_games)
)
SELECT app_id, country, os, period_date, granularity,
       coalesce(i.downloads, c.downloads) AS downloads,
       coalesce(i.revenue_cents, c.revenue_cents) AS revenue_cents,
       coalesce(i.origin, c.origin) AS origin,
       CASE WHEN i.origin IS NULL THEN 'kept' WHEN c.origin IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM incoming i FULL JOIN current_estimates c USING (app_id, country, os, period_date, granularity)
WHERE period_date BETWEEN (SELECT gap_start FROM coverage_gap) AND (SELECT gap_end FROM coverage_gap)
