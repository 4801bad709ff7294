-- The 20 most frequent vocabulary words per class, when the sample is the whole usable corpus.
WITH sw AS (SELECT list(word) AS stops FROM stop_words),
usable AS (SELECT essay_id, CAST(generated AS INTEGER) AS label,
                  trim(regexp_replace(regexp_replace(lower(text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text
           FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]')),
toks AS (SELECT essay_id, label, unnest(list_filter(regexp_extract_all(clean_text, '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(sw.stops, t))) AS term
         FROM usable, sw),
vocab AS (SELECT term FROM toks GROUP BY term HAVING count(DISTINCT essay_id) >= 5),
freq AS (SELECT label, term, count(*) AS frequency FROM toks SEMI JOIN vocab USING (term) GROUP BY label, term),
ranked AS (SELECT label, term, frequency, row_number() OVER (PARTITION BY label ORDER BY frequency DESC, term) AS rank FROM freq)
SELECT label, CASE label WHEN 0 THEN 'human' WHEN 1 THEN 'ai' END AS class_name, CAST(rank AS INTEGER) AS rank,
       term AS word, CAST(frequency AS BIGINT) AS frequency FROM ranked WHERE rank <= 20
