-- uses: rate_observations
WITH trials AS (
    SELECT *, gross_usd * (configured_rate * k) AS expected
    FROM (SELECT *, unnest([0.25, 0.5, 0.75, 1]::DOUBLE[]) AS k FROM rate_observations)
)
SELECT genre_key, market, count(*) AS sample_size, configured_rate AS current_iap_pct,
       median(estimate_usd / gross_usd) AS implied_iap_pct, k AS best_multiplier,
       configured_rate * k AS optimal_iap_pct,
       median(abs(estimate_usd - expected) / expected * 100) AS median_abs_variance_pct,
       abs(implied_iap_pct - configured_rate) > 0.2 * configured_rate AS needs_update
FROM trials
GROUP BY genre_key, market, configured_rate, k
QUALIFY row_number() OVER (PARTITION BY genre_key, market ORDER BY median_abs_variance_pct, k) = 1
