SELECT company_number, row_number() OVER (ORDER BY draw, company_number) AS position, draw
FROM (SELECT DISTINCT companynumber AS company_number, md5(companynumber || 'sample-seed-v1') AS draw
      FROM companies_raw
      WHERE companynumber IS NOT NULL)
QUALIFY position <= 300
