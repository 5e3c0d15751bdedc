-- Diagnosis codes that are NULL or not one upper-case letter and two digits.
SELECT diagnosis_code, count(*) AS row_count FROM requests
WHERE diagnosis_code IS NULL OR NOT regexp_full_match(diagnosis_code, '[A-Z][0-9]{2}')
GROUP BY diagnosis_code
