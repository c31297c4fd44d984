-- uses: monthly_estimates
WITH months AS (
    SELECT app_id, country, os, date_trunc('month', month)::DATE AS month,
           sum(revenue_cents)::BIGINT AS cents
    FROM monthly_estimates
    GROUP BY ALL
)
SELECT app_id, country, os, (earlier.month + INTERVAL 1 MONTH)::DATE AS gap_start,
       later.month - 1 AS gap_end,
       (date_diff('month', earlier.month, later.month) - 1)::INT AS missing_months,
       earlier.cents AS before_cents, later.cents AS after_cents,
       coalesce(nullif(unified_app_id, '') IN (SELECT unified_app_id FROM company_games), false)
           AS is_own
FROM (SELECT *, row_number() OVER (PARTITION BY app_id, country, os ORDER BY month) + 1 AS place
      FROM months) earlier
JOIN (SELECT *, row_number() OVER (PARTITION BY app_id, country, os ORDER BY month) AS place
      FROM months) later USING (app_id, country, os, place)
LEFT JOIN app_listings USING (app_id, country, os)
WHERE missing_months > 0
