-- uses: genre_concentration
SELECT category, country, month, genre_tam_usd, hhi_top10, concentration_tier,
       (genre_tam_usd - lag(genre_tam_usd, 3) OVER series) / lag(genre_tam_usd, 3) OVER series
           AS tam_growth_3m
FROM genre_concentration
WINDOW series AS (PARTITION BY category, country ORDER BY month)
