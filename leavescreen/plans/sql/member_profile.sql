-- One row per requesting member with counts from every member table.
WITH r AS (SELECT member_id, count(*) AS requests FROM requests GROUP BY 1),
     l AS (SELECT member_id, count(*) AS leaves FROM leaves GROUP BY 1),
     c AS (SELECT member_id, count(*) AS contracts,
                  count(*) FILTER (WHERE :as_of BETWEEN valid_from AND valid_to) AS in_force FROM contracts GROUP BY 1),
     b AS (SELECT member_id, count(*) AS beneficiaries, max(credited_months) AS max_credited FROM beneficiaries GROUP BY 1),
     a AS (SELECT member_id, count(*) AS flagged_actions FROM member_actions
           WHERE action_code IN (27, 29, 42, 61, 62, 78) GROUP BY 1)
SELECT r.member_id, r.requests, coalesce(l.leaves, 0), coalesce(c.contracts, 0), coalesce(c.in_force, 0),
       coalesce(b.beneficiaries, 0), b.max_credited, coalesce(a.flagged_actions, 0)
FROM r LEFT JOIN l USING (member_id) LEFT JOIN c USING (member_id) LEFT JOIN b USING (member_id)
LEFT JOIN a USING (member_id)
