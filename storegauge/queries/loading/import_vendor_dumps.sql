-- uses: load_app_catalog, load_app_listings, load_monthly_estimates
SELECT 'estimates' AS table_name, country, count(*) AS row_count,
       count(DISTINCT app_id) AS app_count, sum(downloads)::BIGINT AS downloads,
       sum(revenue_cents)::BIGINT AS revenue_cents, min(period_date) AS first_month,
       max(period_date) AS last_month
FROM load_monthly_estimates GROUP BY country
UNION ALL
SELECT 'listings', country, count(*), count(DISTINCT app_id), NULL, NULL, NULL, NULL
FROM load_app_listings GROUP BY country
UNION ALL
SELECT 'catalog', 'all', count(*), count(DISTINCT unified_app_id), NULL, NULL, NULL, NULL
FROM load_app_catalog HAVING count(*) > 0
