-- Predictions matched to requests by the concatenated text key.
SELECT p.request_no, p.member_id, q.request_no AS req_request_no, q.member_id AS req_member_id,
       q.reviewer, q.received_at
FROM predictions p
LEFT JOIN requests q
       ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
