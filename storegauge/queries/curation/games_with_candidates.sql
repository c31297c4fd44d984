-- uses: name_matches
SELECT g.* REPLACE (best.unified_app_id AS unified_app_id), best.similarity,
       runner_up.similarity AS second_similarity
FROM company_games g
LEFT JOIN name_matches best ON best.product_name = g.product_name AND best.match_rank = 1
LEFT JOIN name_matches runner_up
    ON runner_up.product_name = g.product_name AND runner_up.match_rank = 2
WHERE coalesce(g.unified_app_id, '') = ''
