WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
           unnest([array_to_string(words[place:place + 12], ' ')
                   FOR place IN generate_series(1, greatest(len(words) - 12, 1))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), sized AS (
    SELECT id AS doc_id, words, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size
    FROM texts
    WHERE NOT is_item
), document_windows AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS place,
           unnest([array_to_string(words[at_word:at_word + size - 1], ' ')
                   FOR at_word IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM sized
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM document_windows JOIN item_windows USING (phrase, size)
)
SELECT id AS doc_id,
       len(words) AS n_words,
       count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
GROUP BY id, n_words
