-- Child rows, NULL references and unmatched references per screening link.
SELECT 'predictions_to_requests' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE k IS NULL) AS null_refs,
       count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT CAST(request_no AS VARCHAR) || member_id FROM requests WHERE request_no IS NOT NULL AND member_id IS NOT NULL)) AS orphans
FROM (SELECT CAST(request_no AS VARCHAR) || member_id AS k FROM predictions) p
UNION ALL
SELECT 'requests_to_leaves', count(*), count(*) FILTER (WHERE first_leave_id IS NULL),
       count(*) FILTER (WHERE first_leave_id IS NOT NULL AND first_leave_id NOT IN (SELECT leave_id FROM leaves))
FROM requests
UNION ALL
SELECT 'reviews_to_leaves', count(*), count(*) FILTER (WHERE leave_id IS NULL),
       count(*) FILTER (WHERE leave_id IS NOT NULL AND leave_id NOT IN (SELECT leave_id FROM leaves))
FROM reviews
UNION ALL
SELECT 'leaves_to_reasons', count(*), count(*) FILTER (WHERE reason_code IS NULL),
       count(*) FILTER (WHERE reason_code IS NOT NULL AND reason_code NOT IN (SELECT reason_code FROM reasons))
FROM leaves
UNION ALL
SELECT 'reviews_to_reasons', count(*), count(*) FILTER (WHERE reason_code IS NULL),
       count(*) FILTER (WHERE reason_code IS NOT NULL AND reason_code NOT IN (SELECT reason_code FROM reasons))
FROM reviews
UNION ALL
SELECT 'requests_to_contracts', count(*), count(*) FILTER (WHERE member_id IS NULL),
       count(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM contracts))
FROM requests
