-- uses: export_lines
SELECT file_id, file_name, line_no, cell,
       CASE WHEN contains(header, 'Unified ID') THEN 'unified_id'
            WHEN contains(header, 'Unified Name') THEN 'unified_name'
            WHEN contains(header, 'Class (From') THEN 'class_from'
            WHEN contains(header, 'Class (To') THEN 'class_to'
            WHEN contains(header, 'Genre (From') THEN 'genre_from'
            WHEN contains(header, 'Genre (To') THEN 'genre_to'
            WHEN regexp_matches(header, 'Sub-?genre \(From') THEN 'subgenre_from'
            WHEN regexp_matches(header, 'Sub-?genre \(To') THEN 'subgenre_to' END AS field
FROM (SELECT *, unnest(names) AS header, unnest(cells) AS cell FROM export_lines)
WHERE kind = 'changelog' AND cell IS NOT NULL
