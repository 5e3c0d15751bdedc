-- Leaves and granted days per month of approved_from and resolution.
SELECT date_trunc('month', approved_from)::DATE AS month_start, resolution_code, count(*) AS leaves,
       sum(approved_to - approved_from + 1) AS granted_days
FROM leaves WHERE approved_from <= approved_to
GROUP BY 1, 2
