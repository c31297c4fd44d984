-- uses: dump_records
SELECT cell['unified_app_id'] AS unified_app_id, cell['name'] AS app_name, cell['genre'] AS genre,
       cell['sub_genre'] AS sub_genre, cell['theme'] AS theme, cell['art_style'] AS art_style
FROM dump_records
WHERE kind = 'catalog' AND unified_app_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unified_app_id ORDER BY file_id DESC, line_no DESC) = 1
