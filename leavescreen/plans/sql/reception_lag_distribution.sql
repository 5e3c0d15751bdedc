-- Requests per day count between leave issue and reception.
SELECT CAST(CAST(q.received_at AS DATE) - l.issued_on AS INTEGER) AS lag_days, count(*) AS requests
FROM requests q JOIN leaves l ON l.leave_id = q.first_leave_id
WHERE q.received_at IS NOT NULL
GROUP BY 1
