-- uses: lowered_documents
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]), '') AS ahead
    FROM worded
), phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), mentions AS (
    SELECT doc_id, place, label FROM places JOIN phrases ON starts_with(ahead, phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN mentions USING (doc_id) GROUP BY 1, 2
