-- uses: delivered_lines
WITH required(kind, column_names) AS (
    VALUES ('catalog', ['unified_app_id']), ('variants', ['app_id', 'country', 'os']),
           ('estimates', ['app_id', 'country', 'os', 'month']),
           ('performance', ['product_code', 'market']), ('changelog', ['unified_id'])
), checked AS (
    SELECT *, list_position(names, column_name) AS place, cells[place] AS cell
    FROM delivered_lines
    JOIN (SELECT kind, unnest(column_names) AS column_name FROM required) USING (kind)
    WHERE line_status = 'data' OR column_name = 'product_code'
)
SELECT file_id, line_no::INT AS line_no, column_name, kind,
       CASE WHEN place IS NULL THEN 'no_column'
            WHEN cell IS NULL OR column_name = 'product_code' AND trim(cell, ' ') = '' THEN 'blank'
            WHEN column_name = 'month' AND NOT regexp_matches(cell, '^\d{4}-(0[1-9]|1[0-2])')
            THEN 'invalid' END AS problem
FROM checked
WHERE problem IS NOT NULL
