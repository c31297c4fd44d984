WITH latest AS (
    SELECT * FROM game_edits
    QUALIFY row_number() OVER (PARTITION BY kind, product_name, market ORDER BY edit_id DESC) = 1
)
SELECT game_id, g.product_name, g.market,
       if(c.edit_id IS NULL, g.benchmark_valid_to, c.valid_to) AS benchmark_valid_to,
       if(o.edit_id IS NULL, g.iap_pct_override, o.iap_pct) AS iap_pct_override,
       c.edit_id IS NOT NULL OR o.edit_id IS NOT NULL AS is_edited
FROM company_games g
LEFT JOIN latest c ON c.kind = 'cutoff' AND c.product_name = g.product_name AND c.market = g.market
LEFT JOIN latest o ON o.kind = 'override' AND o.product_name = g.product_name AND o.market = g.market
