-- Messages per word, per label and per word and label, named by grouping.
WITH
smsgs AS (
    SELECT msg_offset, any_value(received_at) AS received_at, any_value(value) AS value
    FROM search_messages GROUP BY msg_offset
),
parsed AS (
    SELECT msg_offset, received_at,
           json_extract_string(CASE WHEN ok THEN value END, '$.timestamp') AS event_timestamp,
           json_extract_string(CASE WHEN ok THEN value END, '$.searched_word') AS searched_word,
           json_extract_string(CASE WHEN ok THEN value END, '$.sentiment_label') AS sentiment_label,
           json_extract_string(CASE WHEN ok THEN value END, '$.part_of_speech') AS part_of_speech
    FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok FROM smsgs)
)
SELECT CASE grouping(searched_word, sentiment_label) WHEN 0 THEN 'word_label' WHEN 1 THEN 'word' ELSE 'label' END AS grouping,
       searched_word, sentiment_label, count(*)::BIGINT AS count
FROM parsed
GROUP BY GROUPING SETS ((searched_word), (sentiment_label), (searched_word, sentiment_label))
