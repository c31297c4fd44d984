SELECT market, term AS country FROM rule_sets WHERE kind = 'country'
