-- uses: read_dump_lines
SELECT file_id, line_no, kind, map(column_names, cells) AS cell
FROM read_dump_lines
WHERE line_status = 'data'
