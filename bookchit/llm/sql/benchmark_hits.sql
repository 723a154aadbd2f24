WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
), onward AS (
    SELECT is_item, id, place, least(n_words, 10) AS width,
        list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)
), windows AS (
    SELECT id AS item_id, width, ten AS run FROM onward WHERE is_item AND len(ten) = width
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS hit
        FROM (SELECT id, place, ten[:w.width] AS run FROM onward, (SELECT DISTINCT width FROM windows) w WHERE NOT is_item)
        JOIN windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
