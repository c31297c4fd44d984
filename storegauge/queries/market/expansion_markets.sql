-- uses: genre_growth, calendar_revenue, rated_games, market_countries
SELECT category, country, month, market, genre_tam_usd, tam_growth_3m, hhi_top10,
       concentration_tier = 'LOW' AS is_underserved,
       (SELECT count(*) FROM calendar_revenue r JOIN rated_games o USING (product_code, market)
        WHERE r.market = m.market AND r.month = g.month AND o.category = g.category) AS own_games,
       row_number() OVER (PARTITION BY month
                          ORDER BY is_underserved DESC, genre_tam_usd DESC, category, country)::INT
           AS expansion_rank
FROM genre_growth g LEFT JOIN market_countries m USING (country)
WHERE tam_growth_3m > 0
