-- uses: performance_lines, changelog_cells
WITH cells AS (
    SELECT kind, 'product' AS field_name, product_code AS field_value FROM performance_lines
    UNION ALL
    SELECT kind, 'market', market FROM performance_lines WHERE market IS NOT NULL
    UNION ALL
    SELECT 'changelog', split_part(field, '_', 1), cell
    FROM changelog_cells WHERE field NOT LIKE 'unified%'
)
SELECT kind, field_name, field_value, count(*) AS occurrences,
       count(*) OVER (PARTITION BY kind, field_name) AS distinct_values,
       CASE kind WHEN 'performance' THEN (SELECT count(*) FROM performance_lines)
            ELSE (SELECT count(DISTINCT (file_id, line_no)) FROM changelog_cells) END AS line_count
FROM cells
GROUP BY kind, field_name, field_value
