-- Hours from reception to the first review of each request's first leave.
SELECT q.request_no, q.member_id, q.received_at, f.first_reviewed_at,
       epoch_us(f.first_reviewed_at - q.received_at) / 3600000000.0 AS hours
FROM requests q
JOIN (SELECT leave_id, min(reviewed_at) AS first_reviewed_at FROM reviews
      WHERE reviewed_at IS NOT NULL GROUP BY 1) f ON f.leave_id = q.first_leave_id
WHERE q.received_at IS NOT NULL
