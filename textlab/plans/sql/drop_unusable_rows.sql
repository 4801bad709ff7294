-- Essays with a text, a label and a non-blank text.
SELECT essay_id, prompt_id, text, generated, submitted_at FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]')
