-- Predictions, members, green rows and self-prescriptions per prescriber.
SELECT prescriber_id, count(*) AS predictions, count(DISTINCT member_id) AS members,
       count(*) FILTER (WHERE signal = 'VERDE') AS green,
       count(*) FILTER (WHERE prescriber_id = member_id) AS self_prescribed
FROM predictions GROUP BY prescriber_id
