-- Every document with its words that lie in a ten-word window of a benchmark item, and whose.
WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all(translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, size,
        array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0))
), phrases AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[n:n + size - 1], ' ')
            FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM phrases JOIN windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
