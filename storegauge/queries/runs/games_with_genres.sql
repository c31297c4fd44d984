-- uses: assign_genres
SELECT g.* REPLACE (a.genre AS genre) FROM company_games g JOIN assign_genres a USING (game_id)
