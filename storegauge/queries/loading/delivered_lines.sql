-- uses: read_dump_lines, export_lines
WITH dump_texts AS (
    SELECT file_id, file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, file_name, string_split_regex(decode(file_bytes), '\r?\n') AS lines
          FROM landed_files WHERE kind IN ('catalog', 'variants', 'estimates'))
)
SELECT file_id, kind, file_name, line_no, line, line_status, column_names AS names, cells
FROM read_dump_lines JOIN dump_texts USING (file_id, line_no)
UNION ALL
SELECT file_id, kind, file_name, line_no,
       array_to_string([coalesce(cell, '') FOR cell IN cells], chr(9)),
       if(kind = 'changelog' OR cells[4] = 'Game Revenue (5)', 'data', 'other_metric'),
       [CASE WHEN contains(name, 'Unified ID') THEN 'unified_id'
             WHEN name = 'Product' THEN 'product_code'
             WHEN name = 'Market' THEN 'market'
             WHEN name = 'Ob Date' THEN 'ob_date' END FOR name IN names],
       cells
FROM export_lines
WHERE list_count(cells) > 0
