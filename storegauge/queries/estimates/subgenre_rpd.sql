-- uses: rpd_model, app_sub_genres
WITH series AS (
    SELECT sub_genre, country, arg_max(lifetime_rpd_usd, month) AS rpd
    FROM rpd_model JOIN app_sub_genres USING (unified_app_id)
    WHERE lifetime_rpd_usd > 0
    GROUP BY sub_genre, unified_app_id, country, os
)
SELECT sub_genre, country, count(*) AS sample_size, quantile_cont(rpd, 0.25) AS p25_rpd,
       median(rpd) AS median_rpd, quantile_cont(rpd, 0.75) AS p75_rpd
FROM series
GROUP BY ALL
