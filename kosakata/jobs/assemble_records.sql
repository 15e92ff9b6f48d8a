-- Runs of consecutive non-blank raw lines of each record, stripped and joined by a space.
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
stripped AS (
    SELECT doc_id, line_no, regexp_replace(value, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS v FROM raw_lines
),
grouped AS (
    SELECT doc_id, line_no, v,
           line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS grp
    FROM stripped WHERE v <> ''
)
SELECT doc_id, (dense_rank() OVER (PARTITION BY doc_id ORDER BY grp))::INTEGER AS record_no,
       string_agg(v, ' ' ORDER BY line_no) AS text
FROM grouped GROUP BY doc_id, grp
