WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
           concat_ws(' ', unnest(words[:-3]), unnest(words[2:-2]), unnest(words[3:])) AS run
    FROM split WHERE len(words) >= 3
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step)
    GROUP BY ALL
), counts AS (
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM counts
