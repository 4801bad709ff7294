-- Test metrics and loss per model.
WITH pred AS (
  SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits
), decoded AS (
  SELECT model, essay_id, true_label,
         CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE))) AS probability
  FROM pred
), c AS (SELECT model, count_if(true_label = 1 AND prediction = 1) AS tp, count_if(true_label = 0 AND prediction = 1) AS fp,
         count_if(true_label = 1 AND prediction = 0) AS fn, count_if(true_label = 0 AND prediction = 0) AS tn FROM decoded GROUP BY model),
l AS (SELECT model, true_label, CAST(logits[1] AS DOUBLE) AS l0, CAST(logits[2] AS DOUBLE) AS l1 FROM pred),
ll AS (SELECT model, avg(ln(exp(l0 - greatest(l0, l1)) + exp(l1 - greatest(l0, l1))) + greatest(l0, l1) - CASE WHEN true_label = 1 THEN l1 ELSE l0 END) AS loss FROM l GROUP BY model)
SELECT model, CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1, loss FROM c JOIN ll USING (model)
