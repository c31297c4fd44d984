SELECT unified_app_id, sub_genre
FROM app_catalog
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY unified_app_id) AND trim(sub_genre, ' ') <> ''
