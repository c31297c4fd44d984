-- uses: market_share
WITH sums AS (
    SELECT genre, market, month, count(*) AS game_count, sum(gross_usd) AS gross_usd,
           sum(iap_usd) AS iap_usd, max(category_usd) AS category_usd,
           first({code: product_code, name: product_name, share: share_pct}
                 ORDER BY iap_usd DESC, product_code) AS top
    FROM market_share
    GROUP BY ALL
)
SELECT * EXCLUDE (top),
       CASE WHEN category_usd > 0 THEN iap_usd / category_usd * 100 END AS portfolio_share_pct,
       top.code AS top_game_code, top.name AS top_game_name, top.share AS top_game_share_pct,
       portfolio_share_pct
           - lag(portfolio_share_pct, 3) OVER (PARTITION BY genre, market ORDER BY month) AS trend_3m_pp
FROM sums
