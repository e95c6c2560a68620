SELECT officer_id, officer_name, count(DISTINCT company) AS total_companies,
       count(DISTINCT company) FILTER (insolvent) AS insolvent_companies,
       count(DISTINCT company) FILTER (dissolved) AS dissolved_companies,
       count(DISTINCT company) FILTER (insolvent OR dissolved) AS adverse_companies
FROM (SELECT DISTINCT officer_id, officer_name FROM flatten_appointments)
LEFT JOIN company_links USING (officer_id)
GROUP BY ALL
