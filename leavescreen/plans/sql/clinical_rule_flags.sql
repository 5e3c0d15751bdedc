-- Self-prescription, psychiatric-limit and day-cap outcomes per matched pair.
SELECT p.request_no, p.member_id, q.diagnosis_code, q.days_requested, c.max_days,
       coalesce(p.prescriber_id <> q.member_id, false),
       coalesce(NOT (q.diagnosis_group = 'PSIQUIATRICAS' AND q.days_requested > 15), false),
       coalesce(q.diagnosis_code IS NOT NULL AND (c.max_days IS NULL OR q.days_requested <= c.max_days), false)
FROM predictions p
JOIN requests q ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
LEFT JOIN day_caps c ON c.diagnosis_code = q.diagnosis_code
