-- Pairs of a leave and a lower-id rejected or reduced leave of the member
-- ending the day before it starts.
SELECT l.leave_id, p.leave_id AS predecessor_id, l.member_id, p.resolution_code AS predecessor_resolution
FROM leaves l
JOIN leaves p
  ON p.member_id = l.member_id AND p.resolution_code IN (2, 4)
 AND p.leave_id < l.leave_id AND p.approved_to + 1 = l.start_on
