WITH post AS (
    SELECT company_number, unnest(from_json(item, '{
        "name": "TEXT", "officer_role": "TEXT", "person_number": "TEXT", "links": {"officer": {"appointments": "TEXT"}},
        "appointed_on": "DATE", "appointed_before": "DATE", "resigned_on": "TEXT", "is_pre_1992_appointment": "BOOL",
        "date_of_birth": {"month": "INT", "year": "INT"}, "nationality": "TEXT", "country_of_residence": "TEXT",
        "address": {"postal_code": "TEXT"}}'))
    FROM (SELECT company_number, unnest(try(json_extract(officers, '$.items[*]'))) AS item FROM company_enrichment)
)
SELECT company_number, name AS officer_name, officer_role, person_number,
       nullif(string_split(links.officer.appointments, '/')[3], '') AS officer_id,
       starts_with(officer_role, 'corporate-') AS is_corporate,
       appointed_on, appointed_before, coalesce(appointed_on, appointed_before) AS appointed_effective,
       try_cast(post.resigned_on AS DATE) AS resigned_on, post.resigned_on IS NULL AS is_active_officer,
       is_pre_1992_appointment IS TRUE AS is_pre_1992,
       date_of_birth.month AS dob_month, date_of_birth.year AS dob_year,
       nationality, country_of_residence, address.postal_code AS officer_postcode
FROM post
