-- Distinct days on granted leave per member and calendar year.
SELECT member_id, CAST(year(day) AS INTEGER) AS cal_year, CAST(count(DISTINCT day) AS INTEGER) AS covered_days
FROM (SELECT member_id, CAST(unnest(generate_series(approved_from, approved_to, INTERVAL 1 DAY)) AS DATE) AS day
      FROM leaves WHERE resolution_code IN (1, 4) AND approved_from <= approved_to) x
GROUP BY member_id, year(day)
