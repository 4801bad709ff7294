-- Error rate per model and length group.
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
      FROM decoded d JOIN essays e USING (essay_id)), x AS (SELECT model, CASE WHEN word_count <= 100 THEN '0-100' WHEN word_count <= 250 THEN '101-250'
            WHEN word_count <= 500 THEN '251-500' ELSE '501+' END AS length_group, is_error FROM o),
frame AS (SELECT * FROM (SELECT DISTINCT model FROM o), (VALUES ('0-100', 1), ('101-250', 2), ('251-500', 3), ('501+', 4)) AS g(length_group, ord))
SELECT f.model, f.length_group, count(x.model) AS texts, count(*) FILTER (WHERE x.is_error) AS errors,
       round_even(100.0 * count(*) FILTER (WHERE x.is_error) / nullif(count(x.model), 0) * 10000, 0) / 10000 AS error_rate_percent
FROM frame f LEFT JOIN x ON x.model = f.model AND x.length_group = f.length_group GROUP BY f.model, f.length_group
