-- Three lowest-id examples per model and error type.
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
      FROM decoded d JOIN essays e USING (essay_id) WHERE e.text IS NOT NULL)
SELECT model, outcome, essay_id, CAST(word_count AS BIGINT) AS word_count,
       substr(trim(regexp_replace(text, '[{WS}]+', ' ', 'g')), 1, 500) || '...' AS excerpt
FROM o WHERE is_error QUALIFY row_number() OVER (PARTITION BY model, outcome ORDER BY essay_id) <= 3
