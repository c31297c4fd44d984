-- uses: monthly_estimates
WITH points AS (
    SELECT app_id, country, os, month, revenue_cents / 100 AS usd, min(chart_rank) AS best
    FROM monthly_estimates JOIN chart_ranks USING (app_id, country, os)
    WHERE revenue_cents > 0 AND date_diff('month', month, chart_date) = 0
      AND chart_type LIKE '%grossing%' AND chart_rank >= 1
    GROUP BY ALL
)
SELECT country, os, count(*) AS points, regr_intercept(ln(usd), ln(best)) AS intercept,
       regr_slope(ln(usd), ln(best)) AS slope, corr(ln(usd), ln(best)) ** 2 AS r_squared,
       exp(intercept + slope * ln(10)) AS rank10_usd
FROM points
GROUP BY country, os
HAVING count(DISTINCT best) > 1 AND count(DISTINCT usd) > 1
