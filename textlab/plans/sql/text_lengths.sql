-- Code points and whitespace-separated words of the raw text.
SELECT essay_id, CAST(length(text) AS BIGINT) AS char_len, CAST(coalesce(len(regexp_extract_all(text, '[^{WS}]+')), 0) AS BIGINT) AS word_count
FROM essays WHERE text IS NOT NULL
