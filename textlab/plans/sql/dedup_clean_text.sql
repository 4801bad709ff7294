-- Lowest essay_id per cleaned text among usable rows.
WITH u AS (SELECT essay_id, CAST(generated AS INTEGER) AS label, trim(regexp_replace(regexp_replace(lower(text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]'))
SELECT essay_id, label, clean_text FROM u
QUALIFY row_number() OVER (PARTITION BY clean_text ORDER BY essay_id) = 1
