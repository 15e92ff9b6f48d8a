-- Bigram precision, recall and F1 of each gold sentence against its reference summary.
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
),
grams AS (
    SELECT sentence, reference_summary,
           CASE WHEN len(cand) >= 2 THEN list_transform(range(1, len(cand)), lambda i: cand[i] || ' ' || cand[i + 1]) ELSE [] END AS p,
           CASE WHEN len(ref) >= 2 THEN list_transform(range(1, len(ref)), lambda i: ref[i] || ' ' || ref[i + 1]) ELSE [] END AS r
    FROM tokenized
),
scored AS (
    SELECT sentence, reference_summary,
           CASE WHEN len(list_distinct(p)) > 0 THEN len(list_intersect(p, r))::DOUBLE / len(list_distinct(p)) ELSE 0.0 END AS precision,
           CASE WHEN len(list_distinct(r)) > 0 THEN len(list_intersect(p, r))::DOUBLE / len(list_distinct(r)) ELSE 0.0 END AS recall
    FROM grams
)
SELECT sentence, reference_summary, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM scored
