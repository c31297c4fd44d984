-- uses: monthly_estimates, app_category
SELECT category, country, month, sum(greatest(revenue_cents, 0))::BIGINT AS revenue_cents,
       sum(greatest(downloads, 0))::BIGINT AS downloads, count(*) AS row_count
FROM monthly_estimates JOIN app_category USING (app_id)
GROUP BY ALL
