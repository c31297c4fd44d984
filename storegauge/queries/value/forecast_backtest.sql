-- uses: launch_cells
WITH cells AS (
    SELECT genre, market, ob_date, period, gross_usd
    FROM launch_cells JOIN company_games USING (product_code, market)
    WHERE gross_usd > 0
), curves AS (
    SELECT genre, market, period, median(gross_usd) AS expected
    FROM cells
    WHERE ob_date + to_months(period) < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT genre, market, count(*) AS test_months,
       median((expected - gross_usd) / gross_usd * 100) AS median_bias_pct,
       median(abs(expected - gross_usd) / gross_usd * 100) AS median_error_pct
FROM cells JOIN curves USING (genre, market, period)
WHERE ob_date >= DATE '2025-01-01'
GROUP BY ALL
