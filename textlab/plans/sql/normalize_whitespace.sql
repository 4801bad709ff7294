-- Whitespace runs collapsed to one space and trimmed.
SELECT essay_id, trim(regexp_replace(text, '[{WS}]+', ' ', 'g')) AS text FROM essays
