-- Resolved first leaves with a score up to each cut-off, and the rejected or reduced ones among them.
WITH scored AS (
    SELECT l.leave_id, l.resolution_code IN (2, 4) AS bad, p.score
    FROM predictions p
    JOIN requests q ON p.request_no || p.member_id = q.request_no || q.member_id
    JOIN leaves l ON l.leave_id = q.first_leave_id
    WHERE p.score IS NOT NULL AND NOT isnan(p.score) AND q.continuation = 'N' AND l.resolution_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.leave_id ORDER BY p.predicted_on DESC, p.score DESC) = 1)
SELECT s.score AS threshold, count(*) AS green, count(*) FILTER (o.bad) AS bad_green,
       count(*) / (SELECT count(*) FROM scored) AS green_share, count(*) FILTER (o.bad) / count(*) AS bad_share
FROM (SELECT DISTINCT score FROM scored) s JOIN scored o ON o.score <= s.score
GROUP BY s.score
