-- uses: monthly_estimates, app_category, load_ad_activity
WITH listed AS (
    SELECT app_id, country, os, date_trunc('month', m.month)::DATE AS month,
           sum(greatest(revenue_cents, 0)) AS cents
    FROM monthly_estimates m
    GROUP BY ALL
), ads AS (
    SELECT DISTINCT app_id, country, date_trunc('month', period_date)::DATE AS month
    FROM load_ad_activity
), apps AS (
    SELECT e.app_id, e.country, e.month, sum(e.cents) FILTER (n.cents IS NOT NULL) AS cents,
           sum(n.cents - e.cents) AS gain
    FROM listed e
    LEFT JOIN listed n ON n.app_id = e.app_id AND n.country = e.country AND n.os = e.os
                      AND n.month = e.month + INTERVAL 1 MONTH
    WHERE e.cents > 0 AND (e.country, e.month) IN (SELECT (country, month) FROM ads)
      AND (e.country, (e.month + INTERVAL 1 MONTH)::DATE) IN (SELECT (country, month) FROM listed)
    GROUP BY ALL
), cases AS (
    SELECT *, (app_id, country, month) IN (SELECT (app_id, country, month) FROM ads) AS advertises
    FROM apps JOIN app_category USING (app_id)
)
SELECT category, country, count(gain) FILTER (advertises) AS advertised_months,
       count(gain) FILTER (NOT advertises) AS other_months,
       count(*) - count(gain) AS unobserved_months,
       sum(gain) FILTER (advertises) / sum(cents) FILTER (advertises) * 100 AS advertiser_growth_pct,
       sum(gain) FILTER (NOT advertises) / sum(cents) FILTER (NOT advertises) * 100 AS other_growth_pct,
       advertiser_growth_pct - other_growth_pct AS lift_pp
FROM cases
GROUP BY category, country
