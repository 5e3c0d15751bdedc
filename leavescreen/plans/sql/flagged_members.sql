-- Members with flagged actions, their count and the distinct codes.
SELECT member_id, count(*) AS flagged_actions, list_sort(list_distinct(list(action_code))) AS flagged_codes
FROM member_actions WHERE action_code IN (27, 29, 42, 61, 62, 78)
GROUP BY member_id
