-- Margins of the reloaded Naive Bayes model on saved test essays.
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
                 ln((1.0 + (SELECT count(*) FROM train)) / (1.0 + doc_freq)) + 1 AS idf FROM top),
test AS (SELECT e.essay_id, CAST(e.generated AS INTEGER) AS label, trim(regexp_replace(regexp_replace(lower(e.text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text
         FROM essays e JOIN split_assignments m USING (essay_id)
         WHERE m.split = 'test' AND e.text IS NOT NULL AND e.generated IS NOT NULL AND regexp_matches(e.text, '[^{WS}]')),
ttoks AS (SELECT essay_id, list_filter(regexp_extract_all(clean_text, '[\p{L}\p{N}_]{2,}'),
                 lambda t: NOT list_contains(sw.stops, t)) AS t FROM test, sw),
tterms AS (SELECT essay_id, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM ttoks),
ttc AS (SELECT essay_id, term, count(*) AS tf FROM tterms GROUP BY ALL),
tw AS (SELECT essay_id, term_id, (1 + ln(tf)) * idf AS w FROM ttc JOIN vocab USING (term)),
tx AS (SELECT essay_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY essay_id)) AS weight FROM tw),
trw AS (SELECT essay_id, label, term_id, (1 + ln(tf)) * idf AS w FROM tc JOIN vocab USING (term)),
trx AS (SELECT label, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY essay_id)) AS x FROM trw),
s AS (SELECT term_id, coalesce(sum(x) FILTER (WHERE label = 1), 0) AS s1, coalesce(sum(x) FILTER (WHERE label = 0), 0) AS s0 FROM trx GROUP BY term_id),
tot AS (SELECT coalesce(sum(x) FILTER (WHERE label = 1), 0) AS t1, coalesce(sum(x) FILTER (WHERE label = 0), 0) AS t0 FROM trx),
v AS (SELECT count(*) AS n FROM vocab),
coef AS (SELECT vocab.term, vocab.term_id,
                (ln(coalesce(s1, 0) + 1.0) - ln(t1 + 1.0 * n)) - (ln(coalesce(s0, 0) + 1.0) - ln(t0 + 1.0 * n)) AS coefficient
         FROM vocab LEFT JOIN s USING (term_id), tot, v),
b AS (SELECT ln(CAST(count_if(label = 1) AS DOUBLE) / count_if(label = 0)) AS b FROM train),
dots AS (SELECT essay_id, sum(weight * coefficient) AS dot FROM tx JOIN coef USING (term_id) GROUP BY essay_id)
SELECT test.essay_id, (SELECT b FROM b) + coalesce(dot, 0) AS margin,
       CASE WHEN (SELECT b FROM b) + coalesce(dot, 0) > 0 THEN 1 ELSE 0 END AS prediction
FROM test LEFT JOIN dots USING (essay_id)
