SELECT a.officer_id AS officer_a, b.officer_id AS officer_b, count(DISTINCT company) AS shared_companies,
       count(DISTINCT company) FILTER (company IN (SELECT company FROM company_links WHERE insolvent))
           AS shared_insolvent
FROM company_links AS a
JOIN company_links AS b USING (company)
WHERE a.officer_id < b.officer_id
  AND (a.appointed_on <= b.resigned_on) IS NOT FALSE AND (b.appointed_on <= a.resigned_on) IS NOT FALSE
GROUP BY officer_a, officer_b
HAVING shared_companies >= 2
