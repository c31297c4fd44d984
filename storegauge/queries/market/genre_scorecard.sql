-- uses: genre_growth, monthly_estimates, ltv_from_rpd, early_retention
WITH stores AS (
    SELECT country, month, sum(revenue_cents) / 100 AS tam_usd
    FROM monthly_estimates WHERE revenue_cents > 0 GROUP BY ALL
), worth AS (
    SELECT category, country, avg(rpd) AS median_rpd, avg(to_30) AS ltv_30, avg(to_90) AS ltv_90
    FROM (SELECT category, country, os, max(median_rpd) AS rpd,
                 max(ltv_usd) FILTER (period <= 1) AS to_30, max(ltv_usd) FILTER (period <= 3) AS to_90
          FROM ltv_from_rpd GROUP BY ALL)
    GROUP BY ALL
), kept AS (
    SELECT category, country, avg(d1_retention) AS d1_retention, avg(d30_retention) AS d30_retention
    FROM early_retention GROUP BY ALL
)
SELECT category, country, month, tam_usd, genre_tam_usd, genre_tam_usd / tam_usd AS revenue_share,
       tam_growth_3m, hhi_top10, concentration_tier, median_rpd, ltv_30, ltv_90, d1_retention,
       d30_retention,
       CASE WHEN tam_growth_3m > 0.10 AND hhi_top10 < 0.25 AND ltv_90 > median(ltv_90) OVER ()
                THEN 'HIGH'
            WHEN tam_growth_3m < -0.05 OR hhi_top10 > 0.5 THEN 'LOW'
            ELSE 'MEDIUM' END AS opportunity
FROM genre_growth
JOIN stores USING (country, month)
LEFT JOIN worth USING (category, country)
LEFT JOIN kept USING (category, country)
