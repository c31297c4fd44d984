SELECT DISTINCT edit_id, kind, product_name, market
FROM game_edits e
WHERE kind IN ('deny', 'cutoff', 'override')
  AND NOT EXISTS (SELECT 1 FROM company_games g
                  WHERE g.product_name = e.product_name AND (e.kind = 'deny' OR g.market = e.market))
