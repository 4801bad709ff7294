-- First text of each class, cut to 700 characters with '...'.
SELECT CAST(generated AS INTEGER) AS label, min(essay_id) AS essay_id,
       substr(arg_min(text, essay_id), 1, 700) || '...' AS excerpt
FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL GROUP BY 1
