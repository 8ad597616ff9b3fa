WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT place, is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), hits AS (
    SELECT doc.place, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + len(item.run))) AS hit
    FROM runs doc JOIN runs item ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
    WHERE NOT doc.is_item AND item.is_item AND item.start <= greatest(1, item.size - 12)
), found AS (
    SELECT place, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (place)
WHERE NOT is_item
