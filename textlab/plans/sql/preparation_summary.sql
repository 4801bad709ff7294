-- Source, usable and de-duplicated row counts with the 80/20 split sizes (test gets ceil(n / 5)).
WITH usable AS (SELECT essay_id, trim(regexp_replace(regexp_replace(lower(text), '(?:http|www\.)[^{WS}]+', ' ', 'g'), '[{WS}]+', ' ', 'g')) AS clean_text
                FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]')),
n AS (SELECT (SELECT count(*) FROM essays) AS source, (SELECT count(*) FROM usable) AS non_empty,
             (SELECT count(DISTINCT clean_text) FROM usable) AS kept)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'source_rows' AS metric, source AS value FROM n UNION ALL
  SELECT 'non_empty_rows', non_empty FROM n UNION ALL
  SELECT 'rows_after_clean_dedup', kept FROM n UNION ALL
  SELECT 'dropped_cleaned_text_duplicates', non_empty - kept FROM n UNION ALL
  SELECT 'train_rows', kept - (kept + 4) // 5 FROM n UNION ALL
  SELECT 'test_rows', (kept + 4) // 5 FROM n UNION ALL
  SELECT 'test_size', 0.2 FROM n UNION ALL
  SELECT 'random_state', 42 FROM n)
