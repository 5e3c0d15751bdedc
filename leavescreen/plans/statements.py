"""SQL statements over the input tables, run as they are by ``sources.run_sql``."""

# Which prescribers serve which employers' staff, and how their leaves end.
PRESCRIBERS_BY_EMPLOYER = """
SELECT
    l.employer_id,
    p.prescriber_id,
    count(DISTINCT l.leave_id) AS leaves,
    count(DISTINCT l.member_id) AS members,
    count(DISTINCT CASE WHEN l.resolution_code = 2 THEN l.leave_id END) AS rejected
FROM leaves l
JOIN requests q ON q.first_leave_id = l.leave_id
JOIN predictions p ON p.request_no = q.request_no AND p.member_id = q.member_id
GROUP BY l.employer_id, p.prescriber_id
"""
