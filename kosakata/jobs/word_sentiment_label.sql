-- Sign label of each valence row.
SELECT word, valence, source_list,
       CASE WHEN valence IS NULL OR isnan(valence) THEN NULL
            WHEN valence > 0 THEN 'Positive' WHEN valence < 0 THEN 'Negative' ELSE 'Neutral' END AS label
FROM valence_lexicon
