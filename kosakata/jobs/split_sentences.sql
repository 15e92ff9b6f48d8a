-- Sentences of each record's raw content, split at white space after . ! or ?.
WITH
msgs AS (
    SELECT msg_offset, any_value(published_at) AS published_at, any_value(value) AS value
    FROM article_messages
    GROUP BY msg_offset
),
records AS (
    SELECT msg_offset AS doc_id, published_at,
           json_extract_string(value, '$.url') AS url,
           json_extract_string(value, '$.title') AS title,
           json_extract_string(value, '$.content') AS content
    FROM msgs
    WHERE json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
      AND json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.url') IS NOT NULL
      AND json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.content') IS NOT NULL
)
SELECT doc_id, generate_subscripts(pieces, 1)::INTEGER AS sentence_no, unnest(pieces) AS sentence
FROM (
    SELECT doc_id,
           list_filter(string_split(regexp_replace(content,
               '([.!?])[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
               '\1' || chr(1), 'g'), chr(1)), lambda x: x <> '') AS pieces
    FROM records
)
