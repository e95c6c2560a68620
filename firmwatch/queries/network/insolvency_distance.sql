WITH RECURSIVE ring(company, hops, nearest_insolvent) USING KEY (company) AS (
    SELECT DISTINCT company, 0, company FROM company_links WHERE insolvent
    UNION ALL
    SELECT company, min(hops) + 1, min(nearest)
    FROM (SELECT officer_id, min(hops) AS hops, min(nearest_insolvent) AS nearest
          FROM ring JOIN company_links USING (company) GROUP BY ALL)
    JOIN company_links USING (officer_id)
    WHERE company NOT IN (SELECT company FROM recurring.ring)
    GROUP BY company
)
SELECT DISTINCT company AS company_number, hops, nearest_insolvent FROM company_links LEFT JOIN ring USING (company)
