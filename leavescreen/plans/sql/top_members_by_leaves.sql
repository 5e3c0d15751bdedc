-- The 100 members with most leaves, ties cut by member id.
SELECT member_id, leaves, CAST(row_number() OVER (ORDER BY leaves DESC, member_id ASC) AS INTEGER) AS rank_no
FROM (SELECT member_id, count(*) AS leaves FROM leaves GROUP BY 1) x
ORDER BY leaves DESC, member_id ASC LIMIT 100
