-- Mean cross-entropy per model over distinct rows.
WITH p AS (SELECT DISTINCT model, essay_id, true_label, logits FROM essay_logits),
l AS (SELECT model, true_label, CAST(logits[1] AS DOUBLE) AS l0, CAST(logits[2] AS DOUBLE) AS l1 FROM p)
SELECT model, count(*) AS rows, avg(ln(exp(l0 - greatest(l0, l1)) + exp(l1 - greatest(l0, l1))) + greatest(l0, l1) - CASE WHEN true_label = 1 THEN l1 ELSE l0 END) AS loss FROM l GROUP BY model
