WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest(list_transform(
            range(1, len(words) - n + 2), lambda i: array_to_string(words[i : i + n - 1], ' ')
        )) AS passage
    FROM worded, lengths
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.n)) AS word
    FROM passages d JOIN passages i USING (passage)
    WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
