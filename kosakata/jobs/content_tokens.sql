-- Lowercased letter-and-digit runs of each reference summary without stop words.
WITH
stop AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'stopwords'),
stoplist AS (SELECT coalesce(list(word), []) AS l FROM stop),
tokenized AS (
    SELECT sentence, reference_summary,
           list_filter(regexp_extract_all(lower(coalesce(sentence, '')), '[\p{L}\p{N}]+'),
                       lambda t: NOT list_contains(l, t)) AS cand,
           list_filter(regexp_extract_all(lower(coalesce(reference_summary, '')), '[\p{L}\p{N}]+'),
                       lambda t: NOT list_contains(l, t)) AS ref
    FROM gold_summaries, stoplist
)
SELECT sentence, reference_summary, ref AS tokens FROM tokenized WHERE reference_summary IS NOT NULL
