WITH items AS (
    SELECT officer_id, unnest(try(json_extract(appointments, '$.items[*]'))) AS item FROM officer_appointments
), open_posts AS (
    SELECT officer_id, item ->> '$.appointed_to.company_number' AS company
    FROM items
    WHERE (item ->> '$.resigned_on') IS NULL AND (item ->> '$.officer_role') NOT LIKE 'corporate-%'
), exposure AS (
    SELECT company AS company_number, if(insolvent_companies >= 10, 3, 2) AS network_risk_level,
           insolvent_companies AS worst_director_insolvencies, officer_id AS worst_officer_id
    FROM open_posts
    JOIN officer_portfolios USING (officer_id)
    WHERE insolvent_companies >= 5
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY insolvent_companies DESC, officer_id) = 1
)
SELECT exposure.*, flag.network_risk_level AS flagged_level
FROM exposure
SEMI JOIN clean_companies USING (company_number)
LEFT JOIN network_risk_build AS flag USING (company_number)
WHERE exposure.network_risk_level > coalesce(flagged_level, 0)
