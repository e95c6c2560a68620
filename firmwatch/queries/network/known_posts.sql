SELECT officer_id, company FROM company_links
UNION
SELECT officer_id, company_number FROM human_rows WHERE officer_id IS NOT NULL
