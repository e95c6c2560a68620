SELECT table_name, company_number AS row_key
FROM (SELECT 'company_enrichment' AS table_name, company_number FROM company_enrichment
      UNION ALL SELECT 'accounts_documents', company_number FROM accounts_documents
      UNION ALL SELECT 'accounts_pdfs', company_number FROM accounts_pdfs
      UNION ALL SELECT 'extracted_flags', company_number FROM flag_extraction_run)
ANTI JOIN sample_targets USING (company_number)
UNION ALL
SELECT 'officer_appointments', officer_id
FROM officer_appointments
ANTI JOIN (SELECT officer_id FROM serving_rows SEMI JOIN sample_targets USING (company_number)) USING (officer_id)
