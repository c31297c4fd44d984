-- uses: calibration_weighted, download_triangulation, rank_implied_revenue
WITH factors AS (
    SELECT genre, market, avg(calibration_factor) AS factor FROM calibration_weighted GROUP BY ALL
), downloads AS (
    SELECT unified_app_id, market, month, sum(best_estimate_usd) AS download_usd
    FROM download_triangulation JOIN market_countries USING (country) GROUP BY ALL
), signals AS (
    SELECT product_code, b.market, month, b.genre, estimate_usd, actual_usd,
           estimate_usd * coalesce(factor, 1) AS calibrated_usd, download_usd, rank_estimate_usd
    FROM benchmark_accuracy b
    LEFT JOIN downloads USING (unified_app_id, market, month)
    LEFT JOIN rank_implied_revenue USING (product_code, market, month)
    LEFT JOIN factors f ON f.genre = coalesce(b.genre, 'Unknown') AND f.market = b.market
), chosen AS (
    SELECT *, [s FOR s IN [{name: 'revenue', usd: calibrated_usd, weight: 1 / 0.6},
                           {name: 'downloads', usd: download_usd, weight: 1 / 0.8},
                           {name: 'rank', usd: rank_estimate_usd, weight: 1 / 0.5}]
               IF s.usd > 0] AS used
    FROM signals
)
SELECT * EXCLUDE (used), array_to_string([s.name FOR s IN used], ',') AS signals_used,
       list_sum([s.usd * s.weight FOR s IN used]) / list_sum([s.weight FOR s IN used])
           AS composite_mid_usd,
       composite_mid_usd * [0.70, 0.80, 0.85][len(used)] AS composite_low_usd,
       composite_mid_usd * [1.30, 1.20, 1.15][len(used)] AS composite_high_usd,
       ['LOW', 'MEDIUM', 'HIGH'][len(used)] AS confidence,
       (composite_mid_usd - actual_usd) / nullif(actual_usd, 0) * 100 AS variance_pct,
       CASE WHEN variance_pct IS NULL THEN 'Unknown'
            WHEN round(abs(variance_pct), 1) < 15 THEN 'Accurate'
            WHEN round(abs(variance_pct), 1) < 40 THEN 'Acceptable'
            ELSE 'Unreliable' END AS accuracy_tier
FROM chosen
