SELECT * REPLACE (
    nullif(company_number, '') AS company_number, nullif(company_name, '') AS company_name,
    nullif(company_status, '') AS company_status, nullif(company_type, '') AS company_type,
    nullif(post_town, '') AS post_town)
FROM company_report
