"""Independent DuckDB reference implementations of the queries expressible in SQL. Tests compare the results."""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts (is_item, id, text)
), placed AS (
    SELECT is_item, id, len(words) AS n_words,
        unnest([{'position': start, 'ahead': words[start:start + 12]} FOR start IN range(1, len(words) + 1)]) AS spot
    FROM split
), windows AS (
    SELECT id AS item_id, len(spot.ahead) AS width, array_to_string(spot.ahead, ' ') AS phrase
    FROM placed WHERE is_item AND len(spot.ahead) = least(n_words, 13)
), probes AS (
    SELECT id, spot.position, array_to_string(spot.ahead[1:width], ' ') AS phrase
    FROM placed, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(position, position + width)) AS word
    FROM probes JOIN windows USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""
