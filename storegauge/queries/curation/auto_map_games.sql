-- uses: games_with_candidates
WITH company_games AS (FROM games_with_candidates), evidence AS (
    SELECT product_code, market, count(*) AS compared,
           count(*) FILTER (accuracy_tier = 'Accurate') AS accurate,
           median(abs(variance_pct)) AS median_abs_variance_pct
    FROM ${benchmark_accuracy}
    GROUP BY ALL
)
SELECT game_id, product_code, market, unified_app_id AS candidate_id, similarity,
       coalesce(compared, 0) AS months, coalesce(accurate, 0) AS accurate_months,
       median_abs_variance_pct,
       CASE WHEN product_name IN (SELECT product_name FROM game_edits WHERE kind = 'deny')
            THEN 'denied'
            WHEN unified_app_id IS NULL THEN 'unmatched'
            WHEN similarity < 0.8 OR second_similarity = similarity THEN 'uncertain'
            WHEN median_abs_variance_pct > 60 AND accurate = 0 THEN 'implausible'
            ELSE 'mapped' END AS outcome
FROM company_games LEFT JOIN evidence USING (product_code, market)
