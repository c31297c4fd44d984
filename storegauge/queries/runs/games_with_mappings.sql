-- uses: apply_mapping
SELECT g.* REPLACE (m.unified_app_id AS unified_app_id)
FROM company_games g JOIN apply_mapping m USING (game_id)
