-- Requests per capped diagnosis code and how many exceed the cap.
SELECT c.diagnosis_code, c.max_days, count(q.diagnosis_code) AS requests_with_code,
       count(*) FILTER (WHERE q.days_requested > c.max_days) AS over_cap,
       max(q.days_requested) AS max_requested
FROM day_caps c LEFT JOIN requests q ON q.diagnosis_code = c.diagnosis_code
GROUP BY c.diagnosis_code, c.max_days
