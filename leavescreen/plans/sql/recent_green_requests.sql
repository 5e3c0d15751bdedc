-- Matched requests received in the look-back window with a green final signal.
SELECT p.member_id, q.request_no, q.received_at, q.reviewer
FROM predictions p
JOIN requests q ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
WHERE CAST(q.received_at AS DATE) >= :as_of - (CASE WHEN isodow(:as_of) = 1 THEN 3 ELSE 1 END)
  AND (CASE WHEN q.reviewer ILIKE '%autvis%' THEN 'autovis' ELSE p.signal END) = 'VERDE'
