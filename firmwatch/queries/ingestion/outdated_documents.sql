SELECT kind, company_number, stored_date, filing_date AS latest_date,
       (filing_date - stored_date)::INT AS days_behind, doc_url
FROM (SELECT 'text' AS kind, company_number, filing_date AS stored_date FROM accounts_documents
      UNION ALL
      SELECT 'pdf', company_number, filing_date FROM accounts_pdfs)
JOIN latest_accounts USING (company_number)
WHERE filing_date > stored_date
