-- Every orphan id compared with every known id.
WITH known AS (SELECT member_id AS known_id FROM leaves UNION SELECT member_id FROM contracts),
orphans AS (
    SELECT member_id AS orphan_id, count(*) AS orphan_rows
    FROM (SELECT member_id FROM requests UNION ALL SELECT member_id FROM predictions
          UNION ALL SELECT member_id FROM beneficiaries UNION ALL SELECT member_id FROM member_actions)
    WHERE member_id NOT IN (SELECT known_id FROM known) GROUP BY member_id)
SELECT orphan_id, known_id, orphan_rows, count(*) OVER (PARTITION BY orphan_id) AS candidates,
       (SELECT count(DISTINCT l.leave_id) FROM requests q JOIN leaves l ON l.leave_id = q.first_leave_id
        WHERE q.member_id = orphan_id AND l.member_id = known_id) AS linked_leaves
FROM orphans JOIN known ON damerau_levenshtein(orphan_id, known_id) = 1
