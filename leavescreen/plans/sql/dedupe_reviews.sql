-- Distinct review records with reason labels.
SELECT DISTINCT v.leave_id, v.justification, v.reason_code, v.reviewed_at, r.reason_label, r.reason_detail
FROM reviews v LEFT JOIN reasons r ON r.reason_code = v.reason_code
