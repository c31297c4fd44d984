-- uses: revenue_collapse_cutoffs
SELECT g.* REPLACE (coalesce(c.benchmark_valid_to, g.benchmark_valid_to) AS benchmark_valid_to)
FROM company_games g LEFT JOIN revenue_collapse_cutoffs c USING (product_code, market)
