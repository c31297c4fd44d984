WITH mapped AS MATERIALIZED (FROM ${games_with_mappings}),
cleared AS MATERIALIZED (WITH company_games AS (FROM mapped) FROM ${games_without_denied}),
edited AS MATERIALIZED (WITH company_games AS (FROM cleared) FROM ${games_with_settings}),
labelled AS MATERIALIZED (WITH company_games AS (FROM edited) FROM ${games_with_genres}),
cut AS MATERIALIZED (WITH company_games AS (FROM labelled) FROM ${games_with_cutoffs}),
new_rates AS MATERIALIZED (
    WITH company_games AS (FROM cut)
    SELECT 'rate' AS kind, market, genre_key AS term, implied_iap_pct AS rate
    FROM ${iap_sensitivity}
    WHERE needs_update AND genre_key <> '' AND sample_size >= 2
),
new_rules AS MATERIALIZED (
    FROM rule_sets ANTI JOIN new_rates USING (kind, market, term) UNION ALL BY NAME FROM new_rates
),
stages AS (
    SELECT 0 AS stage_no, 'baseline' AS stage, * FROM ${benchmark_record}
    UNION ALL (WITH company_games AS (FROM mapped) SELECT 1, 'mappings', * FROM ${benchmark_record})
    UNION ALL (WITH company_games AS (FROM cleared) SELECT 2, 'denials', * FROM ${benchmark_record})
    UNION ALL (WITH company_games AS (FROM edited) SELECT 3, 'settings', * FROM ${benchmark_record})
    UNION ALL (WITH company_games AS (FROM labelled) SELECT 4, 'genres', * FROM ${benchmark_record})
    UNION ALL (WITH company_games AS (FROM cut) SELECT 5, 'cutoffs', * FROM ${benchmark_record})
    UNION ALL (WITH company_games AS (FROM cut), rule_sets AS (FROM new_rules)
               SELECT 6, 'rates', * FROM ${benchmark_record})
)
SELECT *, if(accurate_pct > 20, 1, 0) + if(unreliable_pct < 40, 1, 0)
          + if(median_abs_variance_pct < 30, 1, 0) AS targets_met
FROM stages
