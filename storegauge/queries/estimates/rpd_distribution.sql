-- uses: rpd_model
WITH series AS (
    SELECT arg_max(lifetime_rpd_usd, month) AS rpd FROM rpd_model
    WHERE lifetime_rpd_usd IS NOT NULL GROUP BY unified_app_id, country, os
)
SELECT *
FROM (SELECT count(*) AS model_rows, count(rpd_usd) AS rpd_months, median(rpd_usd) AS median_rpd_usd
      FROM rpd_model),
     (SELECT count(*) AS series_count, quantile_cont(rpd, 0.25) AS lifetime_p25,
             median(rpd) AS lifetime_median, quantile_cont(rpd, 0.75) AS lifetime_p75
      FROM series)
