-- Lower-cased, URL-free, whitespace-normalized text.
SELECT essay_id, trim(regexp_replace(regexp_replace(lower(text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text FROM essays WHERE text IS NOT NULL
