-- Word-count statistics per class.
WITH w AS (SELECT CAST(generated AS INTEGER) AS label, coalesce(len(regexp_extract_all(text, '[^{WS}]+')), 0) AS word_count FROM essays
           WHERE text IS NOT NULL AND generated IS NOT NULL)
SELECT label, CAST(count(*) AS DOUBLE) AS count, round_even(avg(word_count) * 10, 0) / 10 AS mean,
       round_even(stddev_samp(word_count) * 10, 0) / 10 AS std, round_even(CAST(min(word_count) AS DOUBLE) * 10, 0) / 10 AS min,
       round_even(quantile_cont(word_count, 0.25) * 10, 0) / 10 AS q25, round_even(quantile_cont(word_count, 0.5) * 10, 0) / 10 AS q50,
       round_even(quantile_cont(word_count, 0.75) * 10, 0) / 10 AS q75, round_even(CAST(max(word_count) AS DOUBLE) * 10, 0) / 10 AS max FROM w GROUP BY label
