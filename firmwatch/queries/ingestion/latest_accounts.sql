SELECT company_number, filing_date, filing_description AS description, doc_url
FROM filing_items
WHERE filing_category = 'accounts' AND doc_url IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_number ORDER BY filing_date DESC NULLS FIRST, doc_url, filing_description NULLS LAST) = 1
