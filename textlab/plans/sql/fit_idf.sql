-- Smoothed idf per vocabulary term.
WITH sw AS (SELECT list(word) AS stops FROM stop_words),
train0 AS (SELECT e.essay_id, CAST(e.generated AS INTEGER) AS label, trim(regexp_replace(regexp_replace(lower(e.text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text
           FROM essays e JOIN split_assignments m USING (essay_id)
           WHERE m.split = 'train' AND e.text IS NOT NULL AND e.generated IS NOT NULL AND regexp_matches(e.text, '[^{WS}]')),
train AS (SELECT * FROM train0 QUALIFY row_number() OVER (PARTITION BY clean_text ORDER BY essay_id) = 1),
toks AS (SELECT essay_id, label, list_filter(regexp_extract_all(clean_text, '[\p{L}\p{N}_]{2,}'),
                lambda t: NOT list_contains(sw.stops, t)) AS t FROM train, sw),
terms AS (SELECT essay_id, label, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks),
tc AS (SELECT essay_id, label, term, count(*) AS tf FROM terms GROUP BY ALL),
stats AS (SELECT term, count(*) AS doc_freq, sum(tf) AS term_freq FROM tc GROUP BY term HAVING count(*) >= 5),
top AS (SELECT * FROM stats ORDER BY term_freq DESC, term LIMIT 50000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, doc_freq, CAST(term_freq AS BIGINT) AS term_freq,
                 ln((1.0 + (SELECT count(*) FROM train)) / (1.0 + doc_freq)) + 1 AS idf FROM top)
SELECT term, term_id, idf FROM vocab
