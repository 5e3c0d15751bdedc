-- Review rows and distinct leaves per reason label.
SELECT r.reason_label, count(*) AS reviews, count(DISTINCT v.leave_id) AS distinct_leaves
FROM reviews v LEFT JOIN reasons r ON r.reason_code = v.reason_code
GROUP BY r.reason_label
