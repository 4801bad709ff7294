-- Text unchanged and the label cast to int.
SELECT essay_id, text, CAST(generated AS INTEGER) AS label FROM essays
