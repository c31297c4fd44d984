-- uses: monthly_estimates
WITH sums AS (
    SELECT country, month, lower(trim(publisher_name, ' ')) AS publisher, sum(revenue_cents) AS cents,
           sum(downloads)::BIGINT AS downloads, count(DISTINCT app_id) AS app_count
    FROM monthly_estimates LEFT JOIN app_listings USING (app_id, country, os)
    WHERE revenue_cents > 0
    GROUP BY ALL
), shares AS (
    SELECT *, cents / sum(cents) OVER (PARTITION BY country, month) * 100 AS share_pct FROM sums
)
SELECT country, month,
       row_number() OVER (PARTITION BY country, month ORDER BY cents DESC, publisher)::INT
           AS publisher_rank,
       publisher, cents / 100 AS revenue_usd, downloads, app_count, share_pct
FROM shares
WHERE publisher <> ''
QUALIFY publisher_rank <= 10
