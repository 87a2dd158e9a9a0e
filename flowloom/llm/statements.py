"""Reference DuckDB SQL for independently verifying corpus query results."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id, true, text FROM benchmark
), split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda p: array_to_string(words[p:p + 9], ' '))) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - width + 2), lambda p: array_to_string(words[p:p + width - 1], ' '))) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
