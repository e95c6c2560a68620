SELECT * EXCLUDE (call_id, prompt_version, outcome, called_at), called_at AS extracted_at
FROM accepted_replies
WHERE company_number IN (SELECT company_number FROM accounts_pdfs WHERE pdf_bytes IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY company_number ORDER BY called_at DESC, call_id DESC) = 1
