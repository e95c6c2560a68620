SELECT company_number, filing_date, accounts_type, size_bytes, sha256(pdf_bytes) AS pdf_sha256, false AS is_new
FROM accounts_pdfs
UNION ALL
SELECT company_number, filing_date, description, octet_length(payload)::INT, sha256(payload), true
FROM pending_documents
JOIN last_downloads USING (doc_url)
WHERE kind = 'pdf' AND media_type = 'application/pdf' AND status = 200 AND starts_with(hex(payload), hex('%PDF'))
