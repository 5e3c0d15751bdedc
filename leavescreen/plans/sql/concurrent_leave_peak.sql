-- Most counting periods covering one day per member, and the first such day.
WITH d AS (SELECT member_id, CAST(unnest(generate_series(approved_from, approved_to, INTERVAL 1 DAY)) AS DATE) AS day
           FROM leaves WHERE approved_from <= approved_to),
     c AS (SELECT member_id, day, count(*) AS n FROM d GROUP BY 1, 2)
SELECT member_id, max(n) AS peak, min(day) FILTER (WHERE n = m) AS peak_day
FROM (SELECT *, max(n) OVER (PARTITION BY member_id) AS m FROM c) x
GROUP BY member_id
