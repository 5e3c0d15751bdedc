-- Granted leaves running, and members on leave, per day of 2022-2024.
SELECT d.on_day, count(l.leave_id) AS active_leaves, count(DISTINCT l.member_id) AS active_members
FROM (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS on_day) d
LEFT JOIN leaves l
       ON l.resolution_code IN (1, 4) AND l.approved_from <= l.approved_to
      AND d.on_day BETWEEN l.approved_from AND l.approved_to
GROUP BY d.on_day
