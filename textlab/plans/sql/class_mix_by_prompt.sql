-- Essays and machine-written share per prompt.
WITH c AS (SELECT prompt_id, count(*) AS essays, count_if(generated = 1) AS ai_essays FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL AND regexp_matches(text, '[^{WS}]') GROUP BY prompt_id)
SELECT c.prompt_id, p.title, essays, ai_essays, round_even(100.0 * ai_essays / essays * 100, 0) / 100 AS ai_percent
FROM c LEFT JOIN prompts p ON p.prompt_id = c.prompt_id
