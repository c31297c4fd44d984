-- uses: unified_estimates, market_countries
SELECT unified_app_id, market, month,
       sum(revenue_cents) FILTER (revenue_cents > 0) / 100 AS estimate_usd,
       (sum(u.downloads) FILTER (u.downloads > 0))::BIGINT AS downloads
FROM unified_estimates u JOIN market_countries USING (country)
GROUP BY ALL
HAVING max(revenue_cents) > 0 OR max(u.downloads) > 0
