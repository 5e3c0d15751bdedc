-- Other leaves of the member issued in the 365 days up to each leave's issue.
SELECT l.leave_id, count(o.leave_id) AS prior_365,
       coalesce(sum(CASE WHEN o.approved_from <= o.approved_to THEN o.approved_to - o.approved_from + 1 ELSE 0 END), 0)
           AS prior_days_granted
FROM leaves l
LEFT JOIN leaves o ON o.member_id = l.member_id AND o.leave_id <> l.leave_id
      AND o.issued_on BETWEEN l.issued_on - 365 AND l.issued_on
GROUP BY l.leave_id
