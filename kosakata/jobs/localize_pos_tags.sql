-- Display and gold labels of each universal POS tag seen in search events.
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
SELECT tag,
       CASE tag WHEN 'NOUN' THEN 'Kata Nama' WHEN 'PROPN' THEN 'Nama Khas' WHEN 'VERB' THEN 'Kata Kerja'
                WHEN 'ADJ' THEN 'Kata Sifat' WHEN 'ADV' THEN 'Kata Keterangan' WHEN 'ADP' THEN 'Kata Sendi'
                WHEN 'PRON' THEN 'Kata Ganti Nama' WHEN 'DET' THEN 'Kata Penentu' WHEN 'NUM' THEN 'Kata Bilangan'
                WHEN 'PART' THEN 'Partikel' WHEN 'SYM' THEN 'Simbol' WHEN 'X' THEN 'Lain-lain'
                ELSE 'Unknown' END AS display_label,
       CASE WHEN tag IN ('NOUN', 'PROPN') THEN 'kata nama' WHEN tag = 'VERB' THEN 'kata kerja'
            WHEN tag = 'ADJ' THEN 'kata adjektif' WHEN tag = 'ADV' THEN 'kata adverba'
            WHEN tag = 'ADP' THEN 'kata sendi nama' WHEN tag = 'PRON' THEN 'kata ganti nama'
            WHEN tag IN ('DET', 'NUM', 'PART', 'SYM', 'X') THEN 'kata tugas'
            WHEN tag IN ('CCONJ', 'SCONJ') THEN 'kata hubung' WHEN tag = 'INTJ' THEN 'kata seru'
            WHEN tag = 'AUX' THEN 'kata bantu' END AS gold_label
FROM (SELECT DISTINCT part_of_speech AS tag FROM parsed WHERE part_of_speech IS NOT NULL)
