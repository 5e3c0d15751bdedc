-- Prediction and request values that match only through the text key.
WITH p AS (SELECT request_no, member_id, count(*) AS n_predictions FROM predictions GROUP BY ALL),
     q AS (SELECT request_no, member_id, count(*) AS n_requests FROM requests GROUP BY ALL)
SELECT p.request_no, p.member_id, q.request_no AS req_request_no, q.member_id AS req_member_id,
       p.n_predictions, q.n_requests
FROM p JOIN q ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
WHERE p.request_no <> q.request_no OR p.member_id <> q.member_id
