-- uses: rpd_model, app_category, retention_curve
WITH segments AS (
    SELECT category, country, os, median(lifetime_rpd_usd) AS median_rpd
    FROM rpd_model
    JOIN (SELECT DISTINCT unified_app_id, category FROM app_category) USING (unified_app_id)
    WHERE lifetime_rpd_usd > 0
    GROUP BY ALL
)
SELECT category, country, os, period, median_rpd, retention_pct,
       sum(median_rpd * retention_rate) OVER (PARTITION BY category, country, os ORDER BY period)
           AS ltv_usd
FROM segments JOIN retention_curve USING (category, country, os)
