-- uses: launch_cells
WITH cells AS (
    SELECT genre, market, period, gross_usd,
           max(period) FILTER (gross_usd > 0) OVER (PARTITION BY game_id, ob_date) AS last_earning
    FROM launch_cells JOIN company_games USING (product_code, market)
    WHERE genre IS NOT NULL AND period <= date_diff('month', ob_date, DATE '2026-03-01')
), periods AS (
    SELECT genre, market, period, count(*) AS at_risk,
           count(*) FILTER (period > last_earning) AS deaths,
           coalesce(median(gross_usd) FILTER (gross_usd > 0), 0) AS median_gross_usd
    FROM cells
    WHERE period <= last_earning + 1
    GROUP BY ALL
)
SELECT genre, market, period, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY genre, market ORDER BY period) AS survival,
       median_gross_usd, median_gross_usd * survival AS expected_gross_usd
FROM periods
