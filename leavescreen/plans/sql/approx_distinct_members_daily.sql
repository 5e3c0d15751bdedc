-- Rows and distinct members per reception day.
SELECT CAST(received_at AS DATE) AS received_on, count(*) AS row_count,
       CAST(count(DISTINCT member_id) AS DOUBLE) AS members_estimate
FROM requests GROUP BY 1
