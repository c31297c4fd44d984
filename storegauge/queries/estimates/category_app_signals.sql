-- uses: monthly_estimates, record_numbers
WITH ratings AS (
    SELECT app_id, country, record_date AS month, number['rating_avg'] AS rating_avg
    FROM record_numbers
    WHERE endpoint = 'ratings'
    QUALIFY row_number() OVER (
        PARTITION BY app_id, country, record_date ORDER BY response_id DESC, record_no DESC) = 1
), ads AS (
    SELECT DISTINCT app_id, country, record_date AS month, true AS advertises
    FROM record_numbers WHERE endpoint = 'ad_intel'
)
SELECT category_id AS category, country, os, month,
       list_sum(max(revenue_cents, 10)) / 100 AS top10_revenue_usd, avg(rating_avg) AS avg_rating,
       count(advertises) AS num_advertisers
FROM monthly_estimates
JOIN app_listings USING (app_id, country, os)
LEFT JOIN ratings USING (app_id, country, month)
LEFT JOIN ads USING (app_id, country, month)
WHERE category_id IS NOT NULL
GROUP BY ALL
