-- Tenure of the accreditation rule per contract and beneficiary.
SELECT c.member_id, b.beneficiary_id, b.credited_months, c.valid_from,
       (year(:as_of) - year(c.valid_from)) * 12 + month(:as_of) - month(c.valid_from) AS months_since_start,
       abs(coalesce(b.credited_months, 0) + (year(:as_of) - year(c.valid_from)) * 12 + month(:as_of) - month(c.valid_from)) AS tenure,
       coalesce(abs(coalesce(b.credited_months, 0) + (year(:as_of) - year(c.valid_from)) * 12
                    + month(:as_of) - month(c.valid_from)) > 2, false) AS passes
FROM contracts c LEFT JOIN beneficiaries b ON b.member_id = c.member_id
