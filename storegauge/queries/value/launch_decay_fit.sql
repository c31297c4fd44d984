-- uses: monthly_estimates
WITH points AS (
    SELECT app_id, country, os, date_diff('month', release_date, month) AS age,
           revenue_cents / 100 AS usd
    FROM monthly_estimates JOIN app_listings USING (app_id, country, os)
    WHERE revenue_cents > 0 AND age BETWEEN 1 AND 36
)
SELECT app_id, country, os, count(*) AS points, regr_slope(ln(usd), ln(age)) AS decay_exponent,
       exp(regr_intercept(ln(usd), ln(age))) AS first_month_usd,
       first_month_usd * pow(max(age) + 1, decay_exponent) AS next_month_usd
FROM points
GROUP BY app_id, country, os
HAVING count(DISTINCT age) >= 6
