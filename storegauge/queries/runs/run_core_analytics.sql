-- uses: games_without_denied
WITH company_games AS (FROM games_without_denied)
FROM ${core_model_totals}
