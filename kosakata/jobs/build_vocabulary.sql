-- Distinct final words with their first record and position.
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
),
rendered AS (
    SELECT doc_id, published_at, url,
           string_split('URL: ' || url || chr(10) || 'Title: ' || coalesce(title, '') || chr(10) || chr(10)
                        || 'Content:' || chr(10) || content, chr(10)) AS parts
    FROM records
),
raw_lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS value FROM rendered
),
step1 AS (
    SELECT doc_id, line_no,
           lower(regexp_replace(regexp_replace(value, 'URL:[\t\n\x0B\f\r ]*https?://[^\t\n\x0B\f\r ]*', '', 'g'),
                                'www\.[^\t\n\x0B\f\r ]*', '', 'g')) AS v
    FROM raw_lines
),
step3 AS (
    SELECT doc_id, line_no,
           regexp_replace(regexp_replace(regexp_replace(v,
               '(^|[^\p{L}\p{N}_])(title|content)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
               '(^|[^\p{L}\p{N}_])(title|content)([^\p{L}\p{N}_]|$)', '\1\3', 'g'),
               '(^|[^\p{L}\p{N}_])(title|content)([^\p{L}\p{N}_]|$)', '\1\3', 'g') AS v
    FROM step1
),
step5 AS (
    SELECT doc_id, line_no,
           regexp_replace(regexp_replace(regexp_replace(
               regexp_replace(v, '[^a-zA-Z\t\n\x0B\f\r -]', '', 'g'),
               '-{2,}', '', 'g'), '(^|\s)-', '\1', 'g'), '-(\s|$)', '\1', 'g') AS v
    FROM step3
),
clean AS (
    SELECT doc_id, line_no, trim(regexp_replace(v, '[\t\n\x0B\f\r ]+', ' ', 'g')) AS value
    FROM step5
    WHERE trim(regexp_replace(v, '[\t\n\x0B\f\r ]+', ' ', 'g')) <> ''
),
combined AS (
    SELECT doc_id, string_agg(value, ' ' ORDER BY line_no) AS text FROM clean GROUP BY doc_id
),
split_tokens AS (
    SELECT doc_id, string_split(lower(text), ' ') AS t FROM combined
),
toks AS (
    SELECT doc_id, pos, token
    FROM (SELECT doc_id, generate_subscripts(t, 1) AS pos, unnest(t) AS token FROM split_tokens)
    WHERE token <> ''
),
stop AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'stopwords'),
eng AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'english'),
firsts AS (
    SELECT doc_id, token, min(pos) AS pos,
           token IN (SELECT word FROM stop) AS is_stop,
           token IN (SELECT word FROM eng) AS is_eng
    FROM toks GROUP BY doc_id, token
),
final_tokens AS (
    SELECT doc_id, token, (row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1)::INTEGER AS fpos
    FROM firsts WHERE NOT is_stop AND NOT is_eng
)
SELECT token AS word, 0::BIGINT AS batch_id, min(doc_id)::BIGINT AS first_doc, arg_min(fpos, doc_id)::INTEGER AS first_pos
FROM final_tokens GROUP BY token
