-- Prepared rows rebuilt from the saved manifest.
SELECT e.essay_id, trim(regexp_replace(e.text, '[{WS}]+', ' ', 'g')) AS text, CAST(e.generated AS INTEGER) AS label, m.split
FROM essays e JOIN split_assignments m USING (essay_id) WHERE e.text IS NOT NULL AND e.generated IS NOT NULL AND regexp_matches(e.text, '[^{WS}]')
