-- uses: calendar_revenue, rated_games, category_revenue, market_countries
WITH categories AS (
    SELECT category, market, month, sum(net_usd) AS category_usd
    FROM category_revenue JOIN market_countries USING (country) GROUP BY ALL
), stores AS (
    SELECT market, period_date AS month, sum(revenue_cents) / 100 AS store_usd
    FROM market_totals JOIN market_countries USING (country)
    WHERE kind = 'store' AND granularity = 'monthly'
    GROUP BY ALL
), earnings AS (
    SELECT product_code, market, month, c.product_name, c.genre, category, gross_usd,
           if(iap_pct_override > 0, iap_pct_override, c.configured_rate) AS iap_pct
    FROM calendar_revenue c JOIN rated_games USING (product_code, market)
), shares AS (
    SELECT e.*, gross_usd * iap_pct AS iap_usd, category_usd,
           CASE WHEN category_usd > 0 THEN iap_usd / category_usd * 100 END AS share_pct, store_usd,
           CASE WHEN store_usd > 0 THEN iap_usd / store_usd * 100 END AS store_share_pct
    FROM earnings e
    LEFT JOIN categories USING (category, market, month)
    LEFT JOIN stores USING (market, month)
)
SELECT * REPLACE (if(s.share_pct > 100, NULL, s.share_pct) AS share_pct),
       dense_rank() OVER (PARTITION BY genre, market, month ORDER BY iap_usd DESC)::INT
           AS portfolio_rank,
       s.share_pct - lag(s.share_pct, 3) OVER (PARTITION BY product_code, market ORDER BY month)
           AS trend_3m_pp
FROM shares s
