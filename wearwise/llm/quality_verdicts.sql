WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        trim(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS normal
    FROM (
        SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
        FROM docs
    )
),
hosts AS (SELECT source, count(DISTINCT body) AS texts FROM docs GROUP BY source),
frequencies AS (
    SELECT source, normal, count(DISTINCT content) AS holders FROM lines GROUP BY source, normal
),
line_figures AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated,
        count(*) FILTER (holders > 5 AND holders > 0.005 * texts) AS removed_lines,
        sum(line_words) FILTER (holders > 5 AND holders > 0.005 * texts) AS removed_words
    FROM lines AS l
    JOIN frequencies AS f ON l.source IS NOT DISTINCT FROM f.source AND l.normal = f.normal
    JOIN hosts AS h ON l.source IS NOT DISTINCT FROM h.source
    WHERE line_words > 0
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (
        FROM windows WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(repeated, 0) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    coalesce(removed_lines, 0)::INT AS n_removed_lines,
    coalesce(removed_words, 0)::INT AS n_removed_words,
    n_removed_lines > 0 AND n_words - n_removed_words < greatest(50, n_words / 2) AS depleted,
    NOT base_failed AND NOT depleted AS kept
FROM docs LEFT JOIN line_figures USING (doc_id) LEFT JOIN repeats USING (doc_id)
