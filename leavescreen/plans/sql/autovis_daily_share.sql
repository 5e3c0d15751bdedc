-- Requests per reception day and those handled by an automatic reviewer.
SELECT CAST(received_at AS DATE) AS received_on, count(*) AS requests,
       count(*) FILTER (WHERE reviewer ILIKE '%autvis%') AS auto_reviewed,
       count(*) FILTER (WHERE reviewer ILIKE '%autvis%') / count(*) AS share
FROM requests GROUP BY 1
