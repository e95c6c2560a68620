SELECT company_number, row_number() OVER (ORDER BY company_number) AS position, (position + 299) // 300 AS batch_no
FROM (SELECT companynumber AS company_number FROM companies_raw WHERE companynumber IS NOT NULL
      INTERSECT SELECT company_number FROM sample_targets
      EXCEPT SELECT company_number FROM company_enrichment)
