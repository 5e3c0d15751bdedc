-- Contract most recently started on each leave's issue date, and whether it ran then.
SELECT leave_id, valid_from, valid_to, plan_code,
       coalesce(found AND (valid_to IS NULL OR valid_to >= issued_on), false) AS running
FROM (
    SELECT l.leave_id, l.issued_on, c.valid_from, c.valid_to, c.plan_code, c.member_id IS NOT NULL AS found,
           row_number() OVER (PARTITION BY l.leave_id
                              ORDER BY c.valid_from DESC NULLS LAST, c.valid_to DESC NULLS FIRST, c.plan_code ASC NULLS LAST) AS rn
    FROM leaves l LEFT JOIN contracts c ON c.member_id = l.member_id AND c.valid_from <= l.issued_on) x
WHERE rn = 1
