-- uses: delivered_lines
SELECT file_id, kind, file_name, line_no::INT AS line_no, line,
       row_number() OVER (
           PARTITION BY file_id ORDER BY md5(concat_ws(':', 0, line_no, line)))::INT AS sample_no
FROM delivered_lines
QUALIFY sample_no <= 5
