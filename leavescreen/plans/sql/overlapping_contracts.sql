-- Unordered pairs of distinct contract rows of a member whose periods share a day.
WITH c AS (
    SELECT member_id, valid_from, valid_to,
           row_number() OVER (ORDER BY member_id, valid_from, valid_to NULLS LAST, plan_code NULLS LAST) AS rid
    FROM contracts
    WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from))
SELECT a.member_id,
       CASE WHEN a_first THEN a.valid_from ELSE b.valid_from END AS first_from,
       CASE WHEN a_first THEN a.valid_to ELSE b.valid_to END AS first_to,
       CASE WHEN a_first THEN b.valid_from ELSE a.valid_from END AS second_from,
       CASE WHEN a_first THEN b.valid_to ELSE a.valid_to END AS second_to
FROM (
    SELECT a, b, (a.valid_from < b.valid_from
                  OR (a.valid_from = b.valid_from
                      AND coalesce(a.valid_to, DATE '9999-12-31') <= coalesce(b.valid_to, DATE '9999-12-31'))) AS a_first
    FROM c a JOIN c b
      ON a.member_id = b.member_id AND a.rid < b.rid
     AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31')
     AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')) x
