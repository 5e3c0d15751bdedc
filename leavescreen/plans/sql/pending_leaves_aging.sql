-- Unresolved leaves per status: count, oldest issue, and those over 30 days old.
SELECT status_code, count(*) AS pending, min(issued_on) AS oldest_issued,
       count(*) FILTER (WHERE issued_on < :as_of - 30) AS over_30_days
FROM leaves WHERE resolution_code IS NULL GROUP BY status_code
