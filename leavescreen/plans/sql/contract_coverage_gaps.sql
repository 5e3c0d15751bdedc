-- Uncovered spans between a member's merged contract periods (NULL end = open).
WITH p AS (SELECT member_id, valid_from AS lo, coalesce(valid_to, DATE '9999-12-31') AS hi FROM contracts
           WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)),
     s AS (SELECT *, max(hi) OVER (PARTITION BY member_id ORDER BY lo, hi
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM p),
     i AS (SELECT *, sum(CASE WHEN prior_end IS NULL OR lo > prior_end + 1 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY member_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS island FROM s),
     isl AS (SELECT member_id, min(lo) AS st, max(hi) AS en FROM i GROUP BY member_id, island)
SELECT member_id, en + 1 AS gap_from, nx - 1 AS gap_to, CAST(nx - en - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lead(st) OVER (PARTITION BY member_id ORDER BY st) AS nx FROM isl) x
WHERE nx IS NOT NULL
