-- uses: games_with_genres
WITH curated AS MATERIALIZED (
    WITH company_games AS (FROM games_with_genres) FROM ${games_with_cutoffs}
)
FROM (WITH company_games AS (FROM curated) FROM ${calibrated_model_totals})
