-- Linked leaves per request diagnosis code, with rejected and reduced shares.
SELECT q.diagnosis_code, count(*) AS requests,
       count(*) FILTER (WHERE l.resolution_code = 2) AS rejected,
       count(*) FILTER (WHERE l.resolution_code = 4) AS reduced,
       (count(*) FILTER (WHERE l.resolution_code = 2) + count(*) FILTER (WHERE l.resolution_code = 4)) / count(*) AS bad_share
FROM requests q JOIN leaves l ON l.leave_id = q.first_leave_id
GROUP BY q.diagnosis_code
