SELECT product_code, market, ob_date, cell[2:]::INT AS period, gross_usd
FROM launch_revenue UNPIVOT INCLUDE NULLS (gross_usd FOR cell IN (COLUMNS('^m\d+$')))
