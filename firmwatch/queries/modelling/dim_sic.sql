SELECT sic_code, max(nullif(trim(string_split(sic_text, ' - ')[2], ' '), '')) AS sic_description
FROM clean_companies
WHERE sic_code IS NOT NULL
GROUP BY ALL
