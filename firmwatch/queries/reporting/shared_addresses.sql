SELECT postcode_key, count(*) AS companies, count(*) FILTER (risk_tier = 'High') AS high_risk,
       count(*) FILTER (incorporation_date >= DATE '2025-07-21') AS new_companies,
       count(DISTINCT fact.sic_code) AS sectors, avg(risk_score) AS mean_score,
       array_to_string(list(company_number ORDER BY risk_score DESC, company_number)[:3], ',') AS top_companies
FROM risk_fact_build AS fact
JOIN clean_companies USING (company_number)
WHERE postcode_key <> ''
GROUP BY postcode_key
HAVING count(*) >= 5
