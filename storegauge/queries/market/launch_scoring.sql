-- uses: forecast_calibrated, genre_scorecard
WITH first_year AS (
    SELECT genre, market, count(*) AS forecast_months, sum(revenue_mid_usd) AS first_year_usd,
           sum(revenue_low_usd) AS first_year_low_usd
    FROM forecast_calibrated
    WHERE period < 12
    GROUP BY ALL
)
SELECT f.*, c.maps_to AS category, x.maps_to AS country,
       (SELECT avg((opportunity = 'HIGH')::INT - (opportunity = 'LOW')::INT)
        FROM genre_scorecard s
        WHERE s.category = c.maps_to AND s.country = x.maps_to
          AND s.month >= (SELECT max(month) - INTERVAL 11 MONTH FROM genre_scorecard)) AS outlook
FROM first_year f
LEFT JOIN rule_sets c ON c.kind = 'category' AND c.term = lower(trim(genre, ' '))
LEFT JOIN rule_sets x ON x.kind = 'context' AND x.market = f.market
