SELECT reason, incorporation_year, count(*) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY incorporation_year) AS share_of_year
FROM (SELECT CASE WHEN company_number IN (SELECT company_number FROM flag_extraction_run) THEN 'extracted'
                  WHEN company_number NOT IN (SELECT company_number FROM latest_accounts) THEN 'no_linked_document'
                  WHEN company_number NOT IN (SELECT company_number FROM accounts_pdfs WHERE pdf_bytes IS NOT NULL)
                      THEN 'not_fetched'
                  ELSE 'not_extractable' END AS reason,
             year(incorporation_date)::INT AS incorporation_year
      FROM clean_companies
      SEMI JOIN flatten_profiles USING (company_number))
GROUP BY reason, incorporation_year
