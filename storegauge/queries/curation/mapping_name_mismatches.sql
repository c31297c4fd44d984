-- uses: load_public_charts
SELECT DISTINCT g.product_name, g.market, g.unified_app_id, c.app_id, c.app_name AS chart_name,
       c.chart_rank, c.country AS chart_country
FROM company_games g
JOIN app_listings l ON l.unified_app_id = g.unified_app_id AND l.os = 'ios'
JOIN load_public_charts c ON c.app_id = l.app_id
WHERE g.unified_app_id <> ''
  AND NOT list_has_any(
      [word FOR word IN regexp_extract_all(lower(coalesce(g.product_name, '')), '[^\s\pZ]+')
       IF word NOT IN ('mobile', 'game', 'sea', 'mini', 'm', 'the', 'of', 'a')],
      regexp_extract_all(lower(c.app_name), '[^\s\pZ]+'))
