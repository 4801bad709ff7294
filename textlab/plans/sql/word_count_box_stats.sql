-- Quartiles, whisker ends and outliers per class.
WITH w AS (SELECT CAST(generated AS INTEGER) AS label, coalesce(len(regexp_extract_all(text, '[^{WS}]+')), 0) AS word_count FROM essays
           WHERE text IS NOT NULL AND generated IS NOT NULL),
q AS (SELECT label, quantile_cont(word_count, 0.25) AS q1, quantile_cont(word_count, 0.5) AS median,
             quantile_cont(word_count, 0.75) AS q3 FROM w GROUP BY label)
SELECT q.label, q1, median, q3,
       CAST(min(word_count) FILTER (WHERE word_count >= q1 - 1.5 * (q3 - q1)) AS BIGINT) AS lower_whisker,
       CAST(max(word_count) FILTER (WHERE word_count <= q3 + 1.5 * (q3 - q1)) AS BIGINT) AS upper_whisker,
       count_if(word_count < q1 - 1.5 * (q3 - q1) OR word_count > q3 + 1.5 * (q3 - q1)) AS outliers
FROM w JOIN q USING (label) GROUP BY q.label, q1, median, q3
