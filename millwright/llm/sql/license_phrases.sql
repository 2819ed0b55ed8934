-- Where the three base phrases of the licence scan stand in each document.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, [place FOR place IN [{'start': i, 'label': CASE
        WHEN words[i + 1] = 'cc' AND words[i + 2] = 'by' THEN 'cc-by'
        WHEN words[i + 1] = 'general' AND words[i + 2] = 'public' AND words[i + 3] = 'license' THEN 'gpl'
        WHEN words[i + 1] = 'all' AND words[i + 2] = 'rights' AND words[i + 3] = 'reserved' THEN 'reserved'
    END} FOR i IN range(len(words))] IF place.label IS NOT NULL] AS places
    FROM split
)
SELECT doc_id, n_words, len(places) AS n_base, places[1].start AS first_word, places[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([place.label FOR place IN places])), ','), '') AS base_labels
FROM found
