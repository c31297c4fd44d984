-- uses: market_share
WITH months AS (
    SELECT *, lag(category_usd, 3) OVER (PARTITION BY product_code, market ORDER BY month) AS earlier,
           sum(gross_usd) OVER (PARTITION BY market, month) AS market_usd
    FROM market_share
)
SELECT product_code, market, month, gross_usd, store_share_pct, trend_3m_pp,
       CASE WHEN earlier > 0 THEN (category_usd - earlier) / earlier END AS market_growth,
       CASE WHEN trend_3m_pp IS NULL OR market_growth IS NULL THEN 'unknown'
            WHEN trend_3m_pp > 0 AND market_growth > 0 THEN 'invest'
            WHEN trend_3m_pp > 0 THEN 'ride' WHEN market_growth > 0 THEN 'act'
            ELSE 'review' END AS stance,
       gross_usd / market_usd * 100 AS gross_weight_pct
FROM months
QUALIFY month = max(month) OVER (PARTITION BY product_code, market)
