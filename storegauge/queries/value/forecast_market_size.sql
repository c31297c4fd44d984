-- uses: category_revenue
WITH observed AS (
    SELECT category, country, month(c.month) AS season, ln(genre_tam_usd) AS y,
           date_diff('month', DATE '2026-01-01', c.month) AS x
    FROM category_revenue c
    WHERE genre_tam_usd > 0 AND c.month <= '2026-01-01'
), seasons AS (
    SELECT category, country, season, avg(x) AS mean_x, avg(y) AS mean_y FROM observed GROUP BY ALL
), slopes AS (
    SELECT category, country, count(*) AS points, regr_slope(y - mean_y, x - mean_x) AS slope
    FROM observed JOIN seasons USING (category, country, season)
    GROUP BY category, country
    HAVING count(*) >= 24 AND count(DISTINCT season) = 12
), fitted AS (
    SELECT *, mean_y - slope * mean_x AS intercept, if(season = 1, 12, season - 1) AS ahead
    FROM seasons JOIN slopes USING (category, country)
)
SELECT category, country, (DATE '2026-01-01' + to_months(ahead::INT))::DATE AS month, points,
       exp(12 * slope) AS yearly_factor,
       exp(intercept - avg(intercept) OVER (PARTITION BY category, country)) AS seasonal_index,
       exp(intercept + slope * ahead) AS forecast_usd
FROM fitted
