-- Counts per model, true and predicted class, empty cells included.
WITH pred AS (
  SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits
), decoded AS (
  SELECT model, essay_id, true_label,
         CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE))) AS probability
  FROM pred
), m AS (SELECT DISTINCT model FROM decoded),
cells AS (SELECT * FROM m, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(true_label, prediction))
SELECT cells.model, cells.true_label, cells.prediction, count(d.essay_id) AS count
FROM cells LEFT JOIN decoded d USING (model, true_label, prediction) GROUP BY ALL
