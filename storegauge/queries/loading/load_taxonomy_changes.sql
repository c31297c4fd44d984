-- uses: changelog_cells
WITH lines AS (
    SELECT file_id, file_name, line_no, map_from_entries(list((field, cell))) AS cell
    FROM changelog_cells
    WHERE field IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, cell['unified_id'] AS unified_id, file_name AS changelog_source,
       cell['unified_name'] AS unified_name,
       cell['class_from'] AS class_from, cell['class_to'] AS class_to,
       cell['genre_from'] AS genre_from, cell['genre_to'] AS genre_to,
       cell['subgenre_from'] AS subgenre_from, cell['subgenre_to'] AS subgenre_to
FROM lines
WHERE unified_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, unified_id ORDER BY line_no DESC) = 1
