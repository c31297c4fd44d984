-- uses: load_taxonomy_changes
SELECT level, moved_from, moved_to, count(DISTINCT unified_id) AS apps
FROM (SELECT unified_id, unnest(['class', 'genre', 'subgenre']) AS level,
             unnest([class_from, genre_from, subgenre_from]) AS moved_from,
             unnest([class_to, genre_to, subgenre_to]) AS moved_to
      FROM load_taxonomy_changes)
WHERE moved_from <> moved_to
GROUP BY ALL
