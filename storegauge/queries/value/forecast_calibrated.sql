-- uses: launch_cells, rated_games, composite_benchmark
WITH medians AS (
    SELECT genre, market, configured_rate, period, median(gross_usd) AS median_usd,
           count(*) AS cells, stddev_samp(gross_usd) / avg(gross_usd) AS spread
    FROM launch_cells JOIN rated_games USING (product_code, market)
    WHERE ob_date IS NOT NULL AND genre IS NOT NULL AND gross_usd > 0 AND period <= 24
    GROUP BY ALL
), factors AS (
    SELECT genre, market, avg(composite_mid_usd / estimate_usd) AS factor
    FROM composite_benchmark WHERE accuracy_tier IN ('Accurate', 'Acceptable') GROUP BY ALL
)
SELECT genre, market, m.period,
       (SELECT max(ob_date) + INTERVAL 1 MONTH FROM launch_revenue)::DATE AS forecast_month,
       coalesce(factor, 1) AS calibration_factor,
       if(one.cells < 2, 0.5, least(greatest(one.spread, 0.15), 0.6)) AS band,
       m.median_usd * calibration_factor * m.configured_rate AS revenue_mid_usd,
       revenue_mid_usd * (1 - band) AS revenue_low_usd,
       revenue_mid_usd * (1 + band) AS revenue_high_usd
FROM medians m JOIN medians one USING (genre, market) LEFT JOIN factors USING (genre, market)
WHERE one.period = 1
QUALIFY count(*) OVER (PARTITION BY genre, market ORDER BY m.period) = m.period + 1
