WITH files AS (
    SELECT file_id, regexp_extract_all(decode(file_bytes), '("[^"]*"|[^"\r\n])+') AS lines
    FROM landed_files
    WHERE kind = 'mapping'
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), cut AS (
    SELECT file_id, line_no,
           [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM numbered
), entries AS (
    SELECT file_id, l.line_no, l.cells[list_position(h.cells, 'product_code')] AS product_code,
           trim(l.cells[list_position(h.cells, 'unified_app_id')], ' ') AS mapped_to
    FROM cut l JOIN cut h USING (file_id)
    WHERE h.line_no = 1 AND l.line_no > 1
), latest AS (
    SELECT product_code, arg_max(mapped_to, (file_id, line_no)) AS mapped_to
    FROM entries WHERE mapped_to <> '' GROUP BY product_code
)
SELECT game_id, product_code, market, coalesce(mapped_to, g.unified_app_id) AS unified_app_id,
       coalesce(mapped_to, g.unified_app_id) IS DISTINCT FROM g.unified_app_id AS is_changed
FROM company_games g LEFT JOIN latest USING (product_code)
