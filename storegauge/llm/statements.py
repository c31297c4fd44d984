"""DuckDB equivalents of the corpus queries expressible in SQL, used as references in tests."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS length,
        array_to_string(words[place : place + 12], ' ') AS passage
    FROM worded, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS places(place)
    WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, length, unnest(range(1, len(words) - length + 2)) AS place,
        unnest(list_transform(range(1, len(words) - length + 2),
            lambda i: array_to_string(words[i : i + length - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT length FROM windows)
    WHERE kind = 'document'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + length)) AS word
        FROM passages JOIN windows USING (length, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER longest_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER longest_first = 1 AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW longest_first AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

READMITTED_DOCUMENTS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content,
        EXISTS (FROM labels WHERE labels.doc_id = documents.doc_id AND toxic = 1) AS taken_down
    FROM documents
)
SELECT doc_id, n_chars FROM contents QUALIFY bool_and(taken_down) OVER (PARTITION BY content)
"""
