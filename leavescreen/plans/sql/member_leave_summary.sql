-- Size and outcome mix of each member's leave history.
SELECT member_id, count(*) AS leaves,
       count(*) FILTER (WHERE resolution_code = 1) AS approved,
       count(*) FILTER (WHERE resolution_code = 2) AS rejected,
       count(*) FILTER (WHERE resolution_code = 4) AS reduced,
       count(*) FILTER (WHERE resolution_code IS NULL) AS pending,
       coalesce(sum(approved_to - approved_from + 1) FILTER (WHERE approved_from <= approved_to), 0) AS granted_days,
       min(issued_on) AS first_issued, max(issued_on) AS last_issued
FROM leaves GROUP BY member_id
