-- uses: market_share, portfolio_summary, genre_concentration
SELECT table_name, month, count(*) AS row_count, coalesce(sum(control), 0) AS control_total
FROM (
    SELECT 'market_share' AS table_name, month, share_pct AS control FROM market_share
    UNION ALL SELECT 'portfolio_summary', month, iap_usd FROM portfolio_summary
    UNION ALL SELECT 'genre_concentration', month, hhi_top10 FROM genre_concentration
)
GROUP BY ALL
