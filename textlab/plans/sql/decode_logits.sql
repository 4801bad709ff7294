-- Prediction and probability of each distinct scored row.
WITH pred AS (
  SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits
), decoded AS (
  SELECT model, essay_id, true_label,
         CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE))) AS probability
  FROM pred
)
SELECT model, essay_id, true_label, prediction, probability FROM decoded
