-- Bad cases of each prescriber against the usual share for the same diagnosis group and days.
WITH cases AS (
    SELECT DISTINCT p.prescriber_id, l.leave_id, q.diagnosis_group, q.days_requested, l.resolution_code IN (2, 4) AS bad
    FROM predictions p
    JOIN requests q ON p.request_no || p.member_id = q.request_no || q.member_id
    JOIN leaves l ON l.leave_id = q.first_leave_id
    WHERE p.prescriber_id IS NOT NULL AND q.continuation = 'N' AND l.resolution_code IS NOT NULL),
rated AS (SELECT *, avg(bad::INT) OVER (PARTITION BY diagnosis_group, days_requested) AS rate FROM cases)
SELECT prescriber_id, count(*) AS cases, count(*) FILTER (bad) AS bad, sum(rate) AS expected,
       CASE WHEN sum(rate) <> 0 THEN count(*) FILTER (bad) / sum(rate) END AS ratio
FROM rated GROUP BY prescriber_id
