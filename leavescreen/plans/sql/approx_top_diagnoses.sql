-- The twenty most frequent diagnosis codes, ties broken by code.
SELECT diagnosis_code, CAST(n AS DOUBLE) AS rows_estimate,
       CAST(row_number() OVER (ORDER BY n DESC, diagnosis_code ASC) AS INTEGER) AS rank_no
FROM (SELECT diagnosis_code, count(*) AS n FROM requests WHERE diagnosis_code IS NOT NULL GROUP BY 1) x
ORDER BY n DESC, diagnosis_code ASC LIMIT 20
