"""DuckDB queries for the corpus reports that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), text_windows AS (
    SELECT row_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT row_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM text_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT row_id, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id, n_words
"""
