-- Gold summary rows.
SELECT sentence, reference_summary FROM gold_summaries
