-- uses: landed_records
SELECT *,
       map_from_entries([(name, (r ->> name)::DOUBLE) FOR name IN json_keys(r)
                         IF json_type(r, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]) AS number
FROM landed_records
WHERE app_id IS NOT NULL
