-- Pairs that share at least 3 members and 3 times as many as expected, with the ring they belong to.
WITH RECURSIVE shared AS (
    SELECT DISTINCT p.prescriber_id, l.employer_id, l.member_id
    FROM predictions p
    JOIN requests q ON p.request_no || p.member_id = q.request_no || q.member_id
    JOIN leaves l ON l.leave_id = q.first_leave_id
    WHERE p.prescriber_id IS NOT NULL AND l.employer_id IS NOT NULL AND l.member_id IS NOT NULL),
links AS (
    SELECT prescriber_id, employer_id, count(*) AS members,
           (SELECT count(DISTINCT member_id) FROM shared s WHERE s.prescriber_id = o.prescriber_id)
           * (SELECT count(DISTINCT member_id) FROM shared s WHERE s.employer_id = o.employer_id) AS product,
           (SELECT count(DISTINCT member_id) FROM shared) AS everyone
    FROM shared o GROUP BY ALL
    HAVING count(*) >= 3),
kept AS (SELECT * FROM links WHERE members * everyone >= 3 * product),
reached AS (
    SELECT prescriber_id AS origin, prescriber_id FROM kept
    UNION
    SELECT r.origin, b.prescriber_id
    FROM reached r JOIN kept a ON a.prescriber_id = r.prescriber_id JOIN kept b ON b.employer_id = a.employer_id)
SELECT (SELECT min(r.prescriber_id) FROM reached r WHERE r.origin = k.prescriber_id) AS ring_id,
       prescriber_id, employer_id, members, product / everyone AS expected
FROM kept k
