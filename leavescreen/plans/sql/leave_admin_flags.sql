-- Per leave: remarks free of employer rejection, and a contract in force at issue.
SELECT l.leave_id,
       coalesce(NOT (upper(l.remarks) LIKE 'NO TRAMITADA POR%' OR upper(l.remarks) LIKE 'RECHAZADA POR EL EMPLEADOR%'), false)
           AS employer_remarks_ok,
       EXISTS (SELECT 1 FROM contracts c
               WHERE c.member_id = l.member_id AND l.issued_on BETWEEN c.valid_from AND c.valid_to) AS contract_in_force
FROM leaves l
