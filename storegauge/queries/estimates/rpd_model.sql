-- uses: unified_estimates
WITH sums AS (
    SELECT unified_app_id, country, os, month, sum(downloads)::BIGINT AS downloads,
           sum(revenue_cents) AS cents
    FROM unified_estimates
    WHERE country IN ('VN', 'TH', 'PH', 'ID', 'SG', 'MY', 'TW', 'HK')
      AND unified_app_id IN (SELECT unified_app_id FROM company_games)
    GROUP BY ALL
)
SELECT unified_app_id, country, os, month, downloads, cents / 100 AS revenue_usd,
       CASE WHEN cents > 0 AND downloads > 0 THEN revenue_usd / downloads END AS rpd_usd,
       (sum(downloads) OVER so_far)::BIGINT AS cumulative_downloads,
       sum(cents) OVER so_far / 100 AS cumulative_revenue_usd,
       cumulative_revenue_usd / nullif(cumulative_downloads, 0) AS lifetime_rpd_usd
FROM sums
WHERE cents > 0 OR downloads > 0
WINDOW so_far AS (PARTITION BY unified_app_id, country, os ORDER BY month)
