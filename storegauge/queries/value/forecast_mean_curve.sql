-- uses: launch_cells
WITH cells AS (
    SELECT maps_to AS country, period, gross_usd
    FROM launch_cells JOIN company_games USING (product_code, market) JOIN rule_sets USING (market)
    WHERE kind = 'primary' AND period < 12
), countries AS (
    SELECT country,
           coalesce(nullif(stddev_samp(gross_usd) FILTER (period = 1)
                           / nullif(avg(gross_usd) FILTER (period = 1), 0), 0), 0.3) AS volatility
    FROM cells
    GROUP BY country
    HAVING count(gross_usd) FILTER (period = 0) > 0
)
SELECT country, period, volatility, avg(gross_usd) AS revenue_mid_usd,
       revenue_mid_usd * greatest(0, 1 - volatility) AS revenue_low_usd,
       revenue_mid_usd * (1 + volatility) AS revenue_high_usd
FROM cells JOIN countries USING (country)
GROUP BY country, period, volatility
