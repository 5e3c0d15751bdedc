-- Leaves with every contract of the member in force on the issue date.
SELECT l.leave_id, l.member_id, c.valid_from, c.valid_to, c.plan_code
FROM leaves l
JOIN contracts c ON c.member_id = l.member_id AND l.issued_on BETWEEN c.valid_from AND c.valid_to
