-- Per month: the shift of the scores since the month before, and how well they rank bad leaves.
WITH latest AS (
    SELECT date_trunc('month', predicted_on)::DATE AS month, request_no, member_id, score
    FROM predictions WHERE score IS NOT NULL AND NOT isnan(score) AND predicted_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, request_no, member_id ORDER BY predicted_on DESC, score DESC) = 1),
months AS (SELECT month, count(*) AS scored, lag(month) OVER (ORDER BY month) AS earlier FROM latest GROUP BY month),
points AS (
    SELECT DISTINCT m.month, m.earlier, l.score AS x FROM months m JOIN latest l ON l.month IN (m.month, m.earlier)),
shares AS (
    SELECT p.month, p.x, avg((l.score <= p.x)::INT) FILTER (l.month = p.month) AS now,
           avg((l.score <= p.x)::INT) FILTER (l.month = p.earlier) AS before
    FROM points p JOIN latest l ON l.month IN (p.month, p.earlier) GROUP BY p.month, p.x),
cases AS (
    SELECT DISTINCT p.month, p.request_no, p.member_id, p.score, l.leave_id, l.resolution_code IN (2, 4) AS bad
    FROM latest p
    JOIN requests q ON p.request_no || p.member_id = q.request_no || q.member_id
    JOIN leaves l ON l.leave_id = q.first_leave_id
    WHERE q.continuation = 'N' AND l.resolution_code IS NOT NULL),
ranked AS (
    SELECT b.month, avg(CASE WHEN b.score > o.score THEN 1 WHEN b.score = o.score THEN 0.5 ELSE 0 END) AS auc
    FROM cases b JOIN cases o ON o.month = b.month AND b.bad AND NOT o.bad GROUP BY b.month)
SELECT m.month, m.scored, (SELECT max(abs(s.now - s.before)) FROM shares s WHERE s.month = m.month) AS drift,
       (SELECT count(*) FROM cases c WHERE c.month = m.month) AS cases,
       (SELECT count(*) FROM cases c WHERE c.month = m.month AND c.bad) AS bad, r.auc
FROM months m LEFT JOIN ranked r USING (month)
