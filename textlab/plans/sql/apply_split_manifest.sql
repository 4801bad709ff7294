-- Saved split membership of usable essays.
SELECT e.essay_id, CAST(e.generated AS INTEGER) AS label, m.label AS manifest_label, m.split
FROM essays e JOIN split_assignments m USING (essay_id) WHERE e.text IS NOT NULL AND e.generated IS NOT NULL AND regexp_matches(e.text, '[^{WS}]')
