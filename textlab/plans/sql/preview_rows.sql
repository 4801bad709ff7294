-- The three essays with the smallest ids.
SELECT essay_id, text, generated FROM essays ORDER BY essay_id LIMIT 3
