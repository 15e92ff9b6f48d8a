"""DuckDB SQL for queries whose result plain SQL can state, over the table ``documents``."""

EXACT_DUPLICATES = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(plain) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY plain)
"""
