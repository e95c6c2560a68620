SELECT kind, company_number,
       row_number() OVER (PARTITION BY kind ORDER BY filing_date DESC NULLS FIRST, company_number) AS position,
       filing_date, description, doc_url
FROM (SELECT 'text' AS kind, * FROM latest_accounts ANTI JOIN accounts_documents USING (company_number)
      UNION ALL
      SELECT 'pdf', * FROM latest_accounts
      SEMI JOIN sample_targets USING (company_number) ANTI JOIN accounts_pdfs USING (company_number))
