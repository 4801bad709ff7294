-- Essays per class and their share, rows with text and label.
WITH c AS (SELECT CAST(generated AS INTEGER) AS label, count(*) AS count FROM essays
           WHERE text IS NOT NULL AND generated IS NOT NULL GROUP BY 1)
SELECT label, CASE label WHEN 0 THEN 'human' WHEN 1 THEN 'ai' END AS class_name, count,
       round_even(100.0 * count / sum(count) OVER () * 100, 0) / 100 AS proportion_percent FROM c
