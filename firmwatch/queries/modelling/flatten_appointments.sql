SELECT officer_id, officer_name, leaves[1] AS linked_company_number, leaves[2] AS linked_company_name,
       leaves[3] AS linked_company_status, leaves[4] AS officer_role,
       try_cast(leaves[5] AS DATE) AS appointed_on, try_cast(leaves[6] AS DATE) AS resigned_on
FROM (SELECT officer_id, officer_name,
             json_extract_string(
                 unnest(try(json_extract(appointments, '$.items[*]'))),
                 ['$.appointed_to.company_number', '$.appointed_to.company_name', '$.appointed_to.company_status',
                  '$.officer_role', '$.appointed_on', '$.resigned_on']
             ) AS leaves
      FROM officer_appointments)
