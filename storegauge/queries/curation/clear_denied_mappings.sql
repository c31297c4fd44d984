WITH marked AS (
    SELECT *, EXISTS (SELECT 1 FROM game_edits e
                      WHERE e.kind = 'deny' AND e.product_name = g.product_name) AS is_denied
    FROM company_games g
)
SELECT game_id, product_name, market, if(is_denied, NULL, m.unified_app_id) AS unified_app_id,
       is_denied AND m.unified_app_id IS NOT NULL AS is_cleared
FROM marked m
