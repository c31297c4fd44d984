WITH targets AS (
    SELECT DISTINCT unified_app_id, app_name
    FROM app_listings
    WHERE unified_app_id <> '' AND app_name IS NOT NULL
), words AS (
    SELECT name, unnest(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM (SELECT app_name AS name FROM targets UNION SELECT product_name FROM company_games)
), trigrams AS (
    SELECT DISTINCT name, substr(' ' || word || ' ', place + 1, 3) AS trigram
    FROM (SELECT *, unnest(range(length(word))) AS place FROM words)
), weights AS (
    SELECT trigram,
           1 + ln(((SELECT count(*) FROM targets) + 1) / (count(unified_app_id) + 1)) AS weight
    FROM trigrams LEFT JOIN targets ON name = app_name
    GROUP BY trigram
), vectors AS (
    SELECT name, trigram, weight / sqrt(sum(weight * weight) OVER (PARTITION BY name)) AS part
    FROM trigrams JOIN weights USING (trigram)
), compared AS (
    SELECT p.name AS product_name, a.name AS app_name, round(sum(p.part * a.part), 9) AS similarity
    FROM vectors p JOIN vectors a USING (trigram)
    WHERE p.name IN (SELECT product_name FROM company_games)
    GROUP BY ALL
    HAVING similarity >= 0.5
), per_app AS (
    SELECT * FROM compared JOIN targets USING (app_name)
    QUALIFY row_number() OVER (
        PARTITION BY product_name, unified_app_id ORDER BY similarity DESC, app_name) = 1
)
SELECT product_name,
       row_number() OVER (
           PARTITION BY product_name ORDER BY similarity DESC, unified_app_id)::INT AS match_rank,
       unified_app_id, app_name, similarity, coalesce(is_mapped, false) AS is_current
FROM per_app
LEFT JOIN (SELECT DISTINCT product_name, unified_app_id, true AS is_mapped FROM company_games)
    USING (product_name, unified_app_id)
QUALIFY match_rank <= 5
