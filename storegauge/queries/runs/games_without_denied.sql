-- uses: clear_denied_mappings
SELECT g.* REPLACE (c.unified_app_id AS unified_app_id)
FROM company_games g JOIN clear_denied_mappings c USING (game_id)
