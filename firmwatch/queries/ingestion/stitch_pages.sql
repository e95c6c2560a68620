SELECT officer_id, start_index + place AS position,
       item ->> '$.appointed_to.company_number' AS linked_company_number,
       item ->> '$.appointed_to.company_status' AS linked_company_status,
       item ->> 'officer_role' AS officer_role
FROM (SELECT officer_id, start_index, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM chained_pages)
