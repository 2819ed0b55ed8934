-- The counts behind the base quality rules, per row of the documents.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT number, start, string_agg(word, ' ') OVER five AS phrase
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    WINDOW five AS (PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), covered AS (
    SELECT number, unnest(range(start, start + 5)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY number, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT number, count(DISTINCT place) AS repeats FROM covered GROUP BY number) USING (number)
