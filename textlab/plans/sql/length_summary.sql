-- Count, mean, sample std, min, quartiles and max of character and word lengths, 1 decimal.
WITH w AS (SELECT CAST(length(text) AS DOUBLE) AS c, CAST(coalesce(len(regexp_extract_all(text, '[^{WS}]+')), 0) AS DOUBLE) AS x
           FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL),
s AS (SELECT CAST(count(*) AS DOUBLE) AS n, avg(c) AS c_mean, stddev_samp(c) AS c_std, min(c) AS c_min,
             quantile_cont(c, 0.25) AS c_q25, quantile_cont(c, 0.5) AS c_q50, quantile_cont(c, 0.75) AS c_q75, max(c) AS c_max,
             avg(x) AS x_mean, stddev_samp(x) AS x_std, min(x) AS x_min,
             quantile_cont(x, 0.25) AS x_q25, quantile_cont(x, 0.5) AS x_q50, quantile_cont(x, 0.75) AS x_q75, max(x) AS x_max FROM w)
SELECT statistic, round_even(char_len * 10, 0) / 10 AS char_len, round_even(word_count * 10, 0) / 10 AS word_count FROM (
  SELECT 'count' AS statistic, n AS char_len, n AS word_count FROM s UNION ALL
  SELECT 'mean', c_mean, x_mean FROM s UNION ALL
  SELECT 'std', c_std, x_std FROM s UNION ALL
  SELECT 'min', c_min, x_min FROM s UNION ALL
  SELECT 'q25', c_q25, x_q25 FROM s UNION ALL
  SELECT 'q50', c_q50, x_q50 FROM s UNION ALL
  SELECT 'q75', c_q75, x_q75 FROM s UNION ALL
  SELECT 'max', c_max, x_max FROM s)
