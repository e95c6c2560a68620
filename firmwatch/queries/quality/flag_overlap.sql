WITH raised AS (
    SELECT company_number, flag, count(*) OVER (PARTITION BY flag) AS companies FROM flag_evidence_trail
)
SELECT a.flag AS flag_a, b.flag AS flag_b, count(*) AS both_flags,
       a.companies + b.companies - both_flags AS either_flag, both_flags / either_flag AS overlap
FROM raised AS a
JOIN raised AS b USING (company_number)
WHERE a.flag < b.flag
GROUP BY a.flag, b.flag, a.companies, b.companies
