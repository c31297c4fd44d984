SELECT g.*, coalesce(r.rate, d.rate, 0.02) AS configured_rate, c.maps_to AS category
FROM company_games g
LEFT JOIN rule_sets r ON r.kind = 'rate' AND r.market = g.market AND r.term = lower(trim(genre, ' '))
LEFT JOIN rule_sets d ON d.kind = 'default_rate' AND d.market = g.market
LEFT JOIN rule_sets c ON c.kind = 'category' AND c.term = lower(trim(genre, ' '))
