-- uses: export_lines
SELECT *, cells[list_position(names, 'Product')] AS product_code,
       cells[list_position(names, 'Market')] AS market
FROM export_lines
WHERE kind = 'performance' AND trim(product_code, ' ') <> ''
