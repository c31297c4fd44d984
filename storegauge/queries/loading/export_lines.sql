WITH hexed AS (
    SELECT file_id, kind, file_name, regexp_extract_all(hex(file_bytes), '....') AS pairs
    FROM landed_files
    WHERE kind IN ('performance', 'changelog')
), pairs AS (
    SELECT file_id, kind, file_name, pairs[1] = 'FFFE' AS is_little_endian,
           generate_subscripts(pairs, 1) AS place, unnest(pairs) AS pair
    FROM hexed
), units AS (
    SELECT *, ('0x' || if(is_little_endian, pair[3:4] || pair[1:2], pair))::INT AS unit FROM pairs
), characters AS (
    SELECT file_id, kind, file_name, place,
           CASE WHEN unit BETWEEN 55296 AND 56319
                THEN 65536 + (unit - 55296) * 1024
                     + lead(unit) OVER (PARTITION BY file_id ORDER BY place) - 56320
                WHEN unit NOT BETWEEN 56320 AND 57343 THEN unit END AS code_point
    FROM units
    WHERE place > 1
), files AS (
    SELECT file_id, kind, file_name,
           string_split(string_agg(chr(code_point), '' ORDER BY place), chr(13) || chr(10)) AS lines
    FROM characters
    GROUP BY ALL
), numbered AS (
    SELECT file_id, kind, file_name, string_split(lines[1], chr(9)) AS names,
           generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
)
SELECT file_id, kind, file_name, line_no, names,
       [nullif(cell, '') FOR cell IN string_split(line, chr(9))] AS cells
FROM numbered
WHERE line_no > 1
