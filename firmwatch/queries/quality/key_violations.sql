SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (SELECT 'companies_raw' AS table_name, companynumber AS key_value, to_json(t) AS content FROM companies_raw AS t
      UNION ALL SELECT 'sample_targets', company_number, to_json(t) FROM sample_targets AS t
      UNION ALL SELECT 'extraction_labels', company_number, to_json(t) FROM extraction_labels AS t)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
