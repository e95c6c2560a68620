SELECT company_number, try_cast(leaves[1] AS DATE) AS filing_date, leaves[2] AS filing_type,
       leaves[3] AS filing_category, leaves[4] AS filing_subcategory, leaves[5] AS filing_description,
       leaves[6] AS doc_url
FROM (SELECT company_number,
             json_extract_string(
                 unnest(try(json_extract(filing_history, '$.items[*]'))),
                 ['$.date', '$.type', '$.category', '$.subcategory', '$.description', '$.links.document_metadata']
             ) AS leaves
      FROM company_enrichment)
