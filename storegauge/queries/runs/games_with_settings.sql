-- uses: apply_game_settings
SELECT g.* REPLACE (s.benchmark_valid_to AS benchmark_valid_to, s.iap_pct_override AS iap_pct_override)
FROM company_games g JOIN apply_game_settings s USING (game_id)
