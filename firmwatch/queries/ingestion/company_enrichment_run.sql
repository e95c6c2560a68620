SELECT *, false AS is_new FROM company_enrichment
UNION ALL
SELECT *, true FROM assemble_enrichment SEMI JOIN pending_companies USING (company_number)
