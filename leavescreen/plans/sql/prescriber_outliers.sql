-- Prescribers whose mean requested days is over three standard deviations above the others'.
WITH per AS (
    SELECT p.prescriber_id, count(*) AS requests, avg(q.days_requested) AS mean_days
    FROM predictions p
    JOIN requests q ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
    WHERE p.prescriber_id IS NOT NULL AND q.days_requested IS NOT NULL
    GROUP BY p.prescriber_id HAVING count(*) >= 30),
stats AS (SELECT avg(mean_days) AS m, stddev_samp(mean_days) AS s FROM per)
SELECT prescriber_id, requests, mean_days, (mean_days - m) / s AS z
FROM per, stats
WHERE s IS NOT NULL AND s <> 0 AND (mean_days - m) / s > 3
