WITH texts AS (
    SELECT doc_id, item_id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM stretches JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
