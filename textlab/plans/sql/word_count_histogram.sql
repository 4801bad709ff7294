-- Word counts capped at 1,000 in 50 equal bins over each class's own range; empty bins kept.
WITH w AS (SELECT CAST(generated AS INTEGER) AS label,
                  CAST(least(coalesce(len(regexp_extract_all(text, '[^{WS}]+')), 0), 1000) AS DOUBLE) AS x
           FROM essays WHERE text IS NOT NULL AND generated IS NOT NULL),
r0 AS (SELECT label, min(x) AS lo0, max(x) AS hi0 FROM w GROUP BY label),
r AS (SELECT label, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
bins AS (SELECT label, lo, (hi - lo) / 50 AS wd, CAST(b AS INTEGER) AS bin FROM r, range(1, 51) t(b)),
hits AS (SELECT bins.label, bins.bin, count(*) AS essays FROM w JOIN bins ON w.label = bins.label
           AND w.x >= bins.lo + (bins.bin - 1) * bins.wd AND (bins.bin = 50 OR w.x < bins.lo + bins.bin * bins.wd)
         GROUP BY ALL)
SELECT bins.label, bins.bin, bins.lo + (bins.bin - 1) * bins.wd AS bin_start, bins.lo + bins.bin * bins.wd AS bin_end,
       CAST(coalesce(hits.essays, 0) AS BIGINT) AS essays
FROM bins LEFT JOIN hits ON bins.label = hits.label AND bins.bin = hits.bin
