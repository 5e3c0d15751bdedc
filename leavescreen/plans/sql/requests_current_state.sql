-- Newest load per request number and member.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY request_no, member_id
        ORDER BY loaded_at DESC, reviewer ASC NULLS LAST, received_at ASC NULLS LAST,
                 folio_prefix ASC NULLS LAST, operator_name ASC NULLS LAST, first_leave_id ASC NULLS LAST,
                 continuation ASC NULLS LAST, days_requested ASC NULLS LAST, practitioner_type ASC NULLS LAST,
                 diagnosis_group ASC NULLS LAST, diagnosis_code ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM requests) d) x
WHERE rn = 1
