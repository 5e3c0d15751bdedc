-- Counting periods merged where they overlap or follow day after day.
WITH p AS (SELECT member_id, approved_from AS lo, approved_to AS hi FROM leaves WHERE approved_from <= approved_to),
     s AS (SELECT *, CASE WHEN lo > max(hi) OVER (PARTITION BY member_id ORDER BY lo, hi
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
                          OR max(hi) OVER (PARTITION BY member_id ORDER BY lo, hi
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                          THEN 1 ELSE 0 END AS new_island FROM p),
     i AS (SELECT *, sum(new_island) OVER (PARTITION BY member_id ORDER BY lo, hi ROWS UNBOUNDED PRECEDING) AS island FROM s)
SELECT member_id, min(lo) AS episode_start, max(hi) AS episode_end, count(*) AS leaves,
       CAST(max(hi) - min(lo) + 1 AS INTEGER) AS days
FROM i GROUP BY member_id, island
