-- uses: market_share, genre_growth, ltv_from_rpd, forecast_calibrated
WITH games AS (
    SELECT s.*, r.maps_to AS country,
           date_diff('month', (SELECT min(ob_date) FROM launch_revenue l
                               WHERE l.product_code = s.product_code AND l.market = s.market),
                     month)::INT AS period,
           lag(gross_usd, 3) OVER (PARTITION BY product_code, s.market ORDER BY month) AS earlier
    FROM market_share s LEFT JOIN rule_sets r ON r.kind = 'context' AND r.market = s.market
), growth AS (
    SELECT category, country, avg(tam_growth_3m) AS tam_growth_3m FROM genre_growth GROUP BY ALL
), worth AS (
    SELECT category, country, avg(ltv_usd) AS ltv_90_usd FROM ltv_from_rpd GROUP BY ALL
)
SELECT product_code, market, month, product_name, genre, gross_usd, iap_usd, category_usd,
       share_pct, portfolio_rank, trend_3m_pp, hhi_top10, concentration_tier, tam_growth_3m,
       ltv_90_usd, period AS months_since_launch, revenue_mid_usd AS forecast_mid_usd,
       revenue_low_usd AS forecast_low_usd, revenue_high_usd AS forecast_high_usd,
       (gross_usd - earlier) / earlier AS revenue_trend_3m,
       CASE WHEN trend_3m_pp > 0 AND tam_growth_3m > 0 AND hhi_top10 < 0.25 THEN 'HIGH'
            WHEN trend_3m_pp < -2 OR tam_growth_3m < -0.05 OR hhi_top10 > 0.5 THEN 'LOW'
            ELSE 'MEDIUM' END AS opportunity
FROM games
LEFT JOIN genre_concentration USING (category, country, month)
LEFT JOIN growth USING (category, country)
LEFT JOIN worth USING (category, country)
LEFT JOIN forecast_calibrated USING (genre, market, period)
