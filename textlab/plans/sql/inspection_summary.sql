-- Rows, columns, nulls, duplicates and blank texts of the raw corpus.
WITH r AS (
  SELECT count(*) AS rows, count_if(text IS NULL) AS missing_text, count_if(generated IS NULL) AS missing_generated,
         count_if(text IS NOT NULL AND NOT regexp_matches(text, '[^{WS}]')) AS blanks
  FROM essays),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT text, generated FROM essays)),
t AS (SELECT count(*) AS n FROM (SELECT DISTINCT text FROM essays))
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS metric, rows AS value FROM r UNION ALL
  SELECT 'columns', 2 UNION ALL
  SELECT 'missing_text', missing_text FROM r UNION ALL
  SELECT 'missing_generated', missing_generated FROM r UNION ALL
  SELECT 'duplicate_full_rows', r.rows - d.n FROM r, d UNION ALL
  SELECT 'duplicate_texts', r.rows - t.n FROM r, t UNION ALL
  SELECT 'empty_or_whitespace_texts', blanks FROM r)
