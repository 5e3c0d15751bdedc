-- Leave volume, members, rejections and employer rejections per employer.
SELECT employer_id, count(*) AS leaves, count(DISTINCT member_id) AS members,
       count(*) FILTER (WHERE resolution_code = 2) AS rejected,
       count(*) FILTER (WHERE upper(remarks) LIKE 'NO TRAMITADA POR%' OR upper(remarks) LIKE 'RECHAZADA POR EL EMPLEADOR%')
           AS employer_rejections
FROM leaves GROUP BY employer_id
