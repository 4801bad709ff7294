-- Dense positions of usable essays in essay_id order.
SELECT essay_id, CAST(row_number() OVER (ORDER BY essay_id) - 1 AS BIGINT) AS row_id FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]')
