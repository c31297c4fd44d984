-- uses: delivered_lines, missing_required_values
WITH judged AS (
    SELECT file_id, kind, line_no,
           CASE WHEN line_status = 'overflow' THEN 'malformed'
                WHEN is_incomplete THEN 'incomplete'
                WHEN line_status <> 'data' THEN 'skipped' ELSE 'usable' END AS fate,
           [cells[list_position(names, name)] FOR name IN CASE kind
                WHEN 'catalog' THEN ['unified_app_id']
                WHEN 'performance' THEN ['product_code', 'market']
                WHEN 'changelog' THEN ['unified_id'] ELSE ['app_id', 'country', 'os'] END] AS labels,
           CASE kind
                WHEN 'estimates' THEN cells[list_position(names, 'month')][:7]
                WHEN 'performance' THEN try_cast(regexp_extract(
                    cells[list_position(names, 'ob_date')], '^\d{4}-\d\d-\d\d$') AS DATE)::VARCHAR
                WHEN 'changelog' THEN file_id::VARCHAR END AS scope
    FROM delivered_lines
    LEFT JOIN (SELECT DISTINCT file_id, line_no, true AS is_incomplete FROM missing_required_values)
        USING (file_id, line_no)
), ranked AS (
    SELECT file_id, fate, row_number() OVER (
               PARTITION BY kind, fate, labels, scope ORDER BY file_id DESC, line_no DESC) AS place
    FROM judged
)
SELECT file_id, kind, count(fate) AS line_count,
       count(*) FILTER (fate = 'malformed') AS malformed_lines,
       count(*) FILTER (fate = 'incomplete') AS incomplete_lines,
       count(*) FILTER (fate = 'skipped') AS skipped_lines,
       count(*) FILTER (fate = 'usable' AND place > 1) AS superseded_lines,
       count(*) FILTER (fate = 'usable' AND place = 1) AS loadable_lines,
       CASE WHEN line_count = 0 THEN 'empty'
            WHEN malformed_lines + incomplete_lines > 0 THEN 'has_rejects' ELSE 'clean' END AS status
FROM landed_files LEFT JOIN ranked USING (file_id)
WHERE kind IN ('catalog', 'variants', 'estimates', 'performance', 'changelog')
GROUP BY file_id, kind
