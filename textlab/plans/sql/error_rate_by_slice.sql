-- False positives and negatives per model and named slice.
WITH pred AS (
  SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits
), decoded AS (
  SELECT model, essay_id, true_label,
         CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE))) AS probability
  FROM pred
),
o AS (SELECT d.model, d.essay_id, d.true_label, d.prediction, coalesce(len(regexp_extract_all(e.text, '[^{WS}]+')), 0) AS word_count, e.text,
             CASE WHEN d.prediction = 1 AND d.true_label = 0 THEN 'False Positive'
                  WHEN d.prediction = 0 AND d.true_label = 1 THEN 'False Negative' ELSE 'Correct' END AS outcome,
             d.prediction <> d.true_label AS is_error
      FROM decoded d JOIN essays e USING (essay_id) WHERE e.text IS NOT NULL),
hits AS (SELECT o.model, s.slice_name, o.outcome FROM o JOIN error_slices s
         ON (s.phrase IS NULL OR contains(lower(o.text), s.phrase))
        AND (s.min_words IS NULL OR o.word_count >= s.min_words)
        AND (s.max_words IS NULL OR o.word_count <= s.max_words)),
frame AS (SELECT m.model, s.slice_name FROM (SELECT DISTINCT model FROM o) m, error_slices s)
SELECT f.model, f.slice_name, count(h.model) AS texts, count(*) FILTER (WHERE h.outcome = 'False Positive') AS false_positives,
       count(*) FILTER (WHERE h.outcome = 'False Negative') AS false_negatives
FROM frame f LEFT JOIN hits h ON h.model = f.model AND h.slice_name = f.slice_name GROUP BY f.model, f.slice_name
