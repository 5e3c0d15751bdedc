-- Versions of each request by load time; of rows that share it, the first by reviewer, reception and the other columns.
WITH chosen AS (
    SELECT * FROM requests
    QUALIFY row_number() OVER (PARTITION BY request_no, member_id, loaded_at
        ORDER BY reviewer NULLS LAST, received_at NULLS LAST, folio_prefix NULLS LAST, operator_name NULLS LAST,
                 first_leave_id NULLS LAST, continuation NULLS LAST, days_requested NULLS LAST,
                 practitioner_type NULLS LAST, diagnosis_group NULLS LAST, diagnosis_code NULLS LAST) = 1),
states AS (
    SELECT *, row(folio_prefix, operator_name, first_leave_id, reviewer, received_at, continuation, days_requested,
                  practitioner_type, diagnosis_group, diagnosis_code)::VARCHAR AS state FROM chosen),
changed AS (
    SELECT * FROM states
    QUALIFY lag(state) OVER (PARTITION BY request_no, member_id ORDER BY loaded_at) IS DISTINCT FROM state)
SELECT * EXCLUDE (state), row_number() OVER w AS version_no, lead(loaded_at) OVER w AS valid_until
FROM changed WINDOW w AS (PARTITION BY request_no, member_id ORDER BY loaded_at)
