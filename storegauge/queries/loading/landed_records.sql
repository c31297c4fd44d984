WITH parsed AS (
    SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM api_responses WHERE http_status = 200
), located AS (
    SELECT *, CASE
        WHEN json_type(doc) = 'ARRAY' THEN '$'
        WHEN endpoint = 'top_charts' THEN '$.ranking'
        WHEN endpoint = 'retention' AND json_array_length(doc, '$.data') > 0 THEN '$.data'
        WHEN endpoint = 'retention' AND json_array_length(doc, '$.results') > 0 THEN '$.results'
        WHEN endpoint = 'public_charts' AND json_array_length(doc, '$.feed.results') > 0
            THEN '$.feed.results'
        WHEN endpoint = 'public_charts' THEN '$.feed.entry' END AS path
    FROM parsed
), listed AS (
    SELECT * EXCLUDE (doc, body, app_id, country), country AS request_country,
           CASE WHEN path IS NOT NULL THEN json_extract(json_extract(doc, path), '$[*]')
                WHEN endpoint = 'retention' AND (doc ->> 'app_id') <> '' THEN [doc] END AS items
    FROM located
), numbered AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS r
    FROM listed
)
SELECT *,
       [id FOR id IN CASE WHEN path = '$.ranking' THEN [r ->> '$']
                          WHEN path = '$.feed.entry' THEN [r ->> '$.id.attributes."im:id"']
                          WHEN endpoint = 'app_metadata' THEN r ->> ['id', 'app_id']
                          ELSE r ->> ['app_id', 'id', 'ai', 'aid'] END IF id <> ''][1] AS app_id,
       [code FOR code IN r ->> ['country', 'cc', 'c'] IF code <> ''][1] AS country,
       try_cast(regexp_extract(
           coalesce([d FOR d IN r ->> ['date', 'd'] IF d <> ''][1], request_date::VARCHAR),
           '^\d{4}-\d\d-\d\d') AS DATE) AS record_date
FROM numbered
