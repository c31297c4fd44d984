WITH RECURSIVE pairs AS (
    SELECT DISTINCT app_id, unified_app_id FROM app_listings
    WHERE app_id <> '' AND unified_app_id <> ''
), reach(unified_app_id, other) AS (
    SELECT unified_app_id, unified_app_id FROM pairs
    UNION
    SELECT reach.unified_app_id, b.unified_app_id
    FROM reach JOIN pairs a ON a.unified_app_id = reach.other JOIN pairs b ON b.app_id = a.app_id
)
SELECT reach.unified_app_id, min(other) AS cluster_id, count(DISTINCT other) AS unified_ids,
       count(DISTINCT app_id) AS store_ids
FROM reach JOIN pairs ON pairs.unified_app_id = reach.other
GROUP BY reach.unified_app_id
