-- Predictions and distinct requests per scoring day and signal.
SELECT predicted_on, signal, count(*) AS row_count, count(DISTINCT (request_no, member_id)) AS requests
FROM predictions GROUP BY 1, 2
