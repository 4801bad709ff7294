-- Per class precision, recall, F1 and support, then accuracy, macro and weighted averages, 4 decimals.
WITH pred AS (SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits),
decoded AS (SELECT model, true_label, CASE WHEN CAST(logits[2] AS DOUBLE) > CAST(logits[1] AS DOUBLE) THEN 1 ELSE 0 END AS prediction FROM pred),
c AS (SELECT model, count_if(true_label = 1 AND prediction = 1) AS tp, count_if(true_label = 0 AND prediction = 1) AS fp,
             count_if(true_label = 1 AND prediction = 0) AS fn, count_if(true_label = 0 AND prediction = 0) AS tn FROM decoded GROUP BY model),
m AS (SELECT model, tp + fp + fn + tn AS n, tn + fp AS s0, tp + fn AS s1,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN 2 * tn + fp + fn = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fp + fn) END AS f0,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
             CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS acc FROM c),
rows AS (
  SELECT model, 'human' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM m UNION ALL
  SELECT model, 'ai', p1, r1, f1, s1 FROM m UNION ALL
  SELECT model, 'accuracy', NULL, NULL, acc, n FROM m UNION ALL
  SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM m UNION ALL
  SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM m)
SELECT model, row, round_even(precision, 4) AS precision, round_even(recall, 4) AS recall, round_even(f1, 4) AS f1,
       CAST(support AS BIGINT) AS support FROM rows
