-- Every screening candidate before rules, with all fan-outs kept.
SELECT p.request_no, p.member_id, q.request_no AS req_request_no, q.member_id AS req_member_id,
       l.leave_id, r.reason_label, b.beneficiary_id, b.credited_months, c.valid_from, c.valid_to
FROM predictions p
LEFT JOIN requests q
       ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
LEFT JOIN leaves l ON l.leave_id = q.first_leave_id
LEFT JOIN reasons r ON r.reason_code = l.reason_code
LEFT JOIN beneficiaries b ON b.member_id = q.member_id
LEFT JOIN contracts c ON c.member_id = q.member_id
