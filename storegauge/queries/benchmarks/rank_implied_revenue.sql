-- uses: benchmark_accuracy, best_grossing_rank
SELECT product_code, market, month, best_rank,
       CASE WHEN best_rank <= 10 THEN 'top10' WHEN best_rank <= 50 THEN 'top50'
            ELSE 'top100' END AS rank_tier,
       median(actual_usd) OVER (PARTITION BY rank_tier) AS rank_estimate_usd
FROM benchmark_accuracy JOIN best_grossing_rank USING (unified_app_id, market, month)
