-- Rows sampled and unigrams in at least 5 sampled documents, when the sample is the whole usable corpus.
WITH sw AS (SELECT list(word) AS stops FROM stop_words),
usable AS (SELECT essay_id, trim(regexp_replace(regexp_replace(lower(text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text
           FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]')),
toks AS (SELECT essay_id, unnest(list_filter(regexp_extract_all(clean_text, '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(sw.stops, t))) AS term
         FROM usable, sw),
df AS (SELECT term FROM toks GROUP BY term HAVING count(DISTINCT essay_id) >= 5)
SELECT 'sample_size' AS metric, CAST(count(*) AS BIGINT) AS value FROM usable
UNION ALL SELECT 'vocabulary_size', CAST(count(*) AS BIGINT) FROM df
