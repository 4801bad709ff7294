-- Rows per saved split, total and per class.
SELECT split, count(*) AS rows, count_if(label = 0) AS human, count_if(label = 1) AS ai_generated
FROM split_assignments GROUP BY split
