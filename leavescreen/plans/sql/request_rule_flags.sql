-- Request-level rule outcomes per matched prediction and request.
SELECT p.request_no, p.member_id,
       CASE WHEN q.reviewer ILIKE '%autvis%' THEN 'autovis' ELSE p.signal END AS final_signal,
       coalesce((CASE WHEN q.reviewer ILIKE '%autvis%' THEN 'autovis' ELSE p.signal END) = 'VERDE', false),
       coalesce(CAST(q.received_at AS DATE) >= :as_of - (CASE WHEN isodow(:as_of) = 1 THEN 3 ELSE 1 END), false),
       coalesce(q.continuation = 'N', false),
       coalesce(p.leave_type IN (1, 7), false),
       coalesce(q.days_requested < 21, false),
       coalesce(p.channel_code = 3, false),
       coalesce(q.practitioner_type <> 'MATRONA', false)
FROM predictions p
JOIN requests q ON CAST(q.request_no AS VARCHAR) || q.member_id = CAST(p.request_no AS VARCHAR) || p.member_id
