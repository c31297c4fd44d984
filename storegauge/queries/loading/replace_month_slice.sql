-- uses: current_estimates, load_monthly_estimates
WITH slice AS (
    SELECT * FROM load_monthly_estimates QUALIFY period_date = max(period_date) OVER ()
), merged AS (
    SELECT *, true AS is_replaced FROM slice
    UNION ALL
    SELECT * EXCLUDE (load_id), false
    FROM current_estimates ANTI JOIN slice USING (period_date, granularity)
)
SELECT period_date, granularity, count(*) AS row_count, sum(downloads)::BIGINT AS downloads,
       sum(revenue_cents)::BIGINT AS revenue_cents, is_replaced
FROM merged
GROUP BY ALL
