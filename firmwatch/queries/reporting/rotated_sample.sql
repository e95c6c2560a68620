SELECT company_number
FROM (SELECT DISTINCT companynumber AS company_number FROM companies_raw WHERE companynumber IS NOT NULL)
QUALIFY row_number() OVER (ORDER BY md5(company_number || 'sample-seed-v1'), company_number)
    <= (SELECT count(DISTINCT company_number) FROM sample_targets)
