SELECT 'company' AS kind, company_number AS work_key FROM pending_companies
UNION ALL SELECT 'officer', officer_id FROM pending_officers
UNION ALL SELECT kind, company_number FROM pending_documents WHERE kind = 'pdf'
UNION ALL
SELECT 'extraction', company_number
FROM accounts_pdfs ANTI JOIN flag_extraction_run USING (company_number)
WHERE pdf_bytes IS NOT NULL
