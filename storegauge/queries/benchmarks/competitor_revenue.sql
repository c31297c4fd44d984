-- uses: market_estimates, calibration_median
WITH factors AS (
    SELECT maps_to AS category, c.market, sum(sample_size)::BIGINT AS samples,
           sum(calibration_factor * sample_size) / sum(sample_size) AS factor
    FROM calibration_median c JOIN rule_sets ON kind = 'category' AND term = lower(trim(genre, ' '))
    GROUP BY ALL
), categories AS (
    SELECT unified_app_id, genre AS category
    FROM app_catalog
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY unified_app_id)
)
SELECT unified_app_id, market, month, category, estimate_usd,
       coalesce(factor, 1) AS calibration_factor, coalesce(samples, 0) AS sample_size,
       estimate_usd * calibration_factor AS calibrated_usd
FROM market_estimates
ANTI JOIN company_games USING (unified_app_id)
LEFT JOIN categories USING (unified_app_id)
LEFT JOIN factors USING (category, market)
WHERE estimate_usd IS NOT NULL
