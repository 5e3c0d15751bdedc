-- Linked leaves and granted days per request diagnosis code and resolution.
SELECT q.diagnosis_code, l.resolution_code, count(*) AS leaves,
       sum(l.approved_to - l.approved_from + 1) AS granted_days,
       avg(l.approved_to - l.approved_from + 1) AS mean_days
FROM requests q JOIN leaves l ON l.leave_id = q.first_leave_id
WHERE l.approved_from <= l.approved_to
GROUP BY q.diagnosis_code, l.resolution_code
