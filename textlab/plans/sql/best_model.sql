-- Highest F1 in the comparison.
WITH pred AS (
  SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits
), decoded AS (
  SELECT model, essay_id, true_label,
         CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE))) AS probability
  FROM pred
),
t AS (SELECT essay_id FROM split_assignments WHERE split = 'test'),
shared AS (SELECT essay_id FROM decoded WHERE essay_id IN (SELECT essay_id FROM t) GROUP BY essay_id
           HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM decoded)),
c AS (SELECT model, count_if(true_label = 1 AND prediction = 1) AS tp, count_if(true_label = 0 AND prediction = 1) AS fp,
         count_if(true_label = 1 AND prediction = 0) AS fn, count_if(true_label = 0 AND prediction = 0) AS tn FROM decoded WHERE essay_id IN (SELECT essay_id FROM shared) GROUP BY model),
cmp AS (SELECT model, 'new' AS source, CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1 FROM c
        UNION ALL SELECT model, 'saved', accuracy, precision, recall, f1 FROM saved_metrics),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY f1 DESC, CASE source WHEN 'new' THEN 0 ELSE 1 END, model) AS INTEGER) AS position FROM cmp)
SELECT model, source, f1 FROM ranked WHERE position = 1
