-- Resolved first-leave requests within each cap, and how many were cut back.
SELECT c.diagnosis_code, c.max_days, count(*) AS resolved_within_cap,
       count(*) FILTER (WHERE l.resolution_code IN (2, 4)) AS cut_back,
       count(*) FILTER (WHERE l.resolution_code IN (2, 4)) / count(*) AS cut_back_share
FROM requests q
JOIN day_caps c ON c.diagnosis_code = q.diagnosis_code AND q.days_requested <= c.max_days
JOIN leaves l ON l.leave_id = q.first_leave_id AND l.resolution_code IS NOT NULL
WHERE q.continuation = 'N'
GROUP BY c.diagnosis_code, c.max_days
