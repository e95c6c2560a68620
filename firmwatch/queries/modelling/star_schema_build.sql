SELECT company_number, bulk.company_name, ifnull(live_status, company_status) AS company_status, company_type,
       incorporation_date, ifnull(date_of_creation, incorporation_date) AS date_of_creation,
       postcode_key, post_town, sic_code, fetched_at IS NOT NULL AS is_enriched
FROM clean_companies AS bulk
LEFT JOIN flatten_profiles USING (company_number)
