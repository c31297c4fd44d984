WITH files AS (
    SELECT file_id, kind, string_split_regex(decode(file_bytes), '\r?\n') AS lines
    FROM landed_files
    WHERE kind IN ('catalog', 'variants', 'estimates')
), numbered AS (
    SELECT file_id, kind, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
), cut AS (
    SELECT *, [trim(cell, ' ' || chr(9)) FOR cell IN string_split(line, '|')] AS parts FROM numbered
), headers AS (
    SELECT file_id, parts AS names, [i FOR i IN range(1, len(parts) + 1) IF parts[i] <> ''] AS named
    FROM cut
    WHERE line_no = 1
)
SELECT file_id, line_no, kind,
       CASE WHEN len(parts) > len(names) THEN 'overflow'
            WHEN regexp_full_match(parts[named[1]], '-+') THEN 'rule'
            ELSE 'data' END AS line_status,
       [names[i] FOR i IN named] AS column_names,
       CASE WHEN line_status = 'data' THEN [nullif(parts[i], '') FOR i IN named] END AS cells
FROM cut JOIN headers USING (file_id)
WHERE line_no > 1 AND trim(line, ' ' || chr(9)) <> ''
