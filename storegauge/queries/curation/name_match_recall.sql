-- uses: name_matches
WITH products AS (
    SELECT market, product_name, min(match_rank) AS match_rank
    FROM company_games LEFT JOIN name_matches USING (product_name, unified_app_id)
    WHERE unified_app_id <> '' AND product_name IS NOT NULL
    GROUP BY ALL
)
SELECT market, count(*) AS mapped_products,
       count(*) FILTER (match_rank = 1) / count(*) * 100 AS first_pct,
       count(match_rank) / count(*) * 100 AS listed_pct
FROM products
GROUP BY market
