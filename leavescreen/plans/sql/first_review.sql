-- Earliest distinct review of each leave, with reason labels.
SELECT leave_id, justification, reason_code, reviewed_at, reason_label, reason_detail
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY leave_id
        ORDER BY reviewed_at ASC NULLS LAST, justification ASC NULLS LAST, reason_code ASC NULLS LAST,
                 reason_label ASC NULLS LAST, reason_detail ASC NULLS LAST) AS rn
    FROM (
        SELECT DISTINCT v.leave_id, v.justification, v.reason_code, v.reviewed_at, r.reason_label, r.reason_detail
        FROM reviews v LEFT JOIN reasons r ON r.reason_code = v.reason_code) d) x
WHERE rn = 1
