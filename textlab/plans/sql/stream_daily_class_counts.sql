-- Usable essays per UTC day and label.
SELECT DATE '1970-01-01' + CAST(floor(epoch(submitted_at) / 86400) AS INTEGER) AS day,
       CAST(generated AS INTEGER) AS label, count(*) AS essays
FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]') GROUP BY ALL
