-- Each model's metrics per essay prompt.
WITH pred AS (
  SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits
), decoded AS (
  SELECT model, essay_id, true_label,
         CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction,
         1.0 / (1.0 + exp(CAST(logits[1] AS DOUBLE) - CAST(logits[2] AS DOUBLE))) AS probability
  FROM pred
), j AS (SELECT d.*, e.prompt_id FROM decoded d JOIN essays e USING (essay_id)),
c AS (SELECT model, prompt_id, count(*) AS rows, count_if(true_label = 1 AND prediction = 1) AS tp, count_if(true_label = 0 AND prediction = 1) AS fp,
         count_if(true_label = 1 AND prediction = 0) AS fn, count_if(true_label = 0 AND prediction = 0) AS tn FROM j GROUP BY model, prompt_id)
SELECT c.model, c.prompt_id, p.title, rows, CAST(tp + tn AS DOUBLE) / (tp + tn + fp + fn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1 FROM c LEFT JOIN prompts p ON p.prompt_id = c.prompt_id
