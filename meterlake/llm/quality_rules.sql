WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, lower(trim(regexp_replace(regexp_replace(line, '[\x20\x09-\x0D]+', ' ', 'g'), '[0-9]+', '0', 'g'), ' ')) AS plain
    FROM (SELECT place, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), counted AS (
    SELECT place, line, count(DISTINCT content) OVER (PARTITION BY source, plain) AS with_line,
           count(DISTINCT content) OVER (PARTITION BY source) AS on_host
    FROM lines
), by_line AS (
    SELECT place, count(*) - count(DISTINCT line) AS n_dup_lines,
           sum(length(line)) FILTER (with_line > 4 AND with_line > 0.01 * on_host) AS removed_chars
    FROM counted GROUP BY place
), windows AS (
    SELECT place, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW onward AS (PARTITION BY place ORDER BY start)
), repeats AS (
    SELECT place, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT place, unnest([start, start + 1, start + 2]) AS covered
        FROM (SELECT * FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, run) > 1)
    )
    GROUP BY place
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(removed_chars, 0)::BIGINT AS removed_chars,
           2 * coalesce(removed_chars, 0) > length(text) AS depleted
    FROM docs LEFT JOIN by_line USING (place) LEFT JOIN repeats USING (place)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, removed_chars
FROM measured
