-- uses: monthly_estimates, app_category
WITH earned AS (
    SELECT app_id, country, category, date_trunc('month', month)::DATE AS month,
           sum(revenue_cents) AS cents
    FROM monthly_estimates JOIN app_category USING (app_id)
    WHERE revenue_cents > 0
    GROUP BY ALL
), paired AS (
    SELECT category, country, month, before, cents, is_new
    FROM (SELECT *, month = min(month) OVER (PARTITION BY app_id, country) AS is_new FROM earned)
    FULL JOIN (SELECT app_id, country, category, (month + INTERVAL 1 MONTH)::DATE AS month,
                      cents AS before
               FROM earned) USING (app_id, country, category, month)
)
SELECT category, country, month, coalesce(sum(before), 0)::BIGINT AS previous_cents,
       coalesce(sum(cents) FILTER (is_new), 0)::BIGINT AS new_cents,
       coalesce(sum(cents) FILTER (before IS NULL AND NOT is_new), 0)::BIGINT AS returning_cents,
       coalesce(sum(cents - before) FILTER (cents > before), 0)::BIGINT AS grown_cents,
       coalesce(sum(before - cents) FILTER (cents < before), 0)::BIGINT AS shrunk_cents,
       coalesce(sum(before) FILTER (cents IS NULL), 0)::BIGINT AS lost_cents,
       coalesce(sum(cents), 0)::BIGINT AS current_cents,
       count(*) FILTER (is_new) AS new_apps, count(*) FILTER (cents IS NULL) AS lost_apps
FROM paired
WHERE month > (SELECT min(month) FROM earned) AND month <= (SELECT max(month) FROM earned)
GROUP BY ALL
