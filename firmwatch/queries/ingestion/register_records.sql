-- Every non-empty line of a register file, cut into fields, with its file's header and any reason to reject it.
WITH cut AS (
    SELECT file_path, line_no, line,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*")*[^,]*)', 1)] AS fields
    FROM register_lines
    WHERE regexp_matches(file_path, '(^|/)BasicCompanyData[^/]*\.csv$') AND line <> ''
)
SELECT file_path, body.line_no, body.line, body.fields,
       [translate(lower(trim(name)), '. ', '__') FOR name IN header.fields] AS names,
       CASE WHEN len(string_split(body.line, '"')) % 2 = 0 THEN 'unbalanced_quotes'
            WHEN len(body.fields) > len(header.fields) THEN 'too_many_fields' END AS reason
FROM cut AS body
JOIN cut AS header USING (file_path)
WHERE header.line_no = 1 AND body.line_no > 1
