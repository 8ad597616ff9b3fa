WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT place, shingle
    FROM (
        SELECT *, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
        FROM (SELECT place, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
        WINDOW onward AS (PARTITION BY place ORDER BY start)
    )
    WHERE start <= greatest(1, size - 3)
), sizes AS MATERIALIZED (
    SELECT place, count(*) AS size FROM shingles GROUP BY place
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.place AS one, b.place AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.place = one JOIN sizes y ON y.place = other
    WHERE one <> other AND 100 * shared >= 85 * (x.size + y.size - shared)
), reached AS (
    SELECT place, doc_id FROM docs
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = place
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM docs
LEFT JOIN sizes USING (place)
LEFT JOIN (SELECT place, min(doc_id) AS component_id FROM reached GROUP BY place) USING (place)
LEFT JOIN (SELECT one AS place, count(*) AS n_links FROM links GROUP BY one) USING (place)
