-- uses: monthly_estimates, app_category
SELECT category, country, month, sum(revenue_cents) / 100 AS net_usd,
       sum(greatest(revenue_cents, 0)) / 100 AS genre_tam_usd,
       sum(if(revenue_cents > 0, downloads, 0))::BIGINT AS downloads,
       count(DISTINCT app_id) FILTER (revenue_cents > 0) AS app_count
FROM monthly_estimates JOIN app_category USING (app_id)
GROUP BY ALL
