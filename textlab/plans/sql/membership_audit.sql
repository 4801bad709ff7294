-- Scored rows of each model against the saved test split.
WITH t AS (SELECT essay_id, label FROM split_assignments WHERE split = 'test'),
per AS (SELECT model, essay_id, count(*) AS n, min(true_label) AS lo, max(true_label) AS hi FROM essay_logits GROUP BY ALL),
j AS (SELECT per.*, t.label FROM per LEFT JOIN t USING (essay_id))
SELECT model, (SELECT count(*) FROM t) AS test_rows, count(*) AS scored,
       (SELECT count(*) FROM t) - count_if(label IS NOT NULL) AS missing,
       count_if(label IS NULL) AS extra, CAST(sum(n - 1) AS BIGINT) AS repeated,
       count_if(label IS NOT NULL AND (lo <> label OR hi <> label)) AS label_mismatch
FROM j GROUP BY model
