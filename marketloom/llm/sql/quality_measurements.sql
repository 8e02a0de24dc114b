-- The base measurements of each document, and whether they alone reject it.
WITH worded AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
phrases AS (
    SELECT doc_id, place, list(word) OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place
    FROM phrases
    WHERE len(phrase) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded
LEFT JOIN covered USING (doc_id)
