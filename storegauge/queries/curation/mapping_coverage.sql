-- uses: calendar_revenue
WITH earned AS (
    SELECT market, coalesce(unified_app_id, '') <> '' AS is_mapped,
           (SELECT sum(gross_usd) FROM calendar_revenue r
            WHERE r.product_code = g.product_code AND r.market = g.market) AS usd
    FROM company_games g
)
SELECT market, count(*) AS games, count(*) FILTER (is_mapped) AS mapped_games,
       count(usd) FILTER (NOT is_mapped) AS unmapped_earning_games, coalesce(sum(usd), 0) AS gross_usd,
       coalesce(sum(usd) FILTER (is_mapped), 0) / sum(usd) * 100 AS mapped_gross_pct
FROM earned
GROUP BY market
