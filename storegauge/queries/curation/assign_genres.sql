SELECT game_id, product_name, g.market, coalesce(g.genre, r.maps_to) AS genre,
       CASE WHEN g.genre IS NOT NULL THEN 'kept' WHEN rule_id IS NOT NULL THEN 'assigned'
            ELSE 'unmatched' END AS outcome,
       rule_id
FROM company_games g
LEFT JOIN rule_sets r
  ON g.genre IS NULL AND r.kind = 'pattern' AND contains(lower(product_name), lower(r.term))
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rule_id) = 1
