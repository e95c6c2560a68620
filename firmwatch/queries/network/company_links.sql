-- The links that name a company, with how each shows it.
SELECT officer_id, linked_company_number AS company, appointed_on, resigned_on,
       coalesce(linked_company_status IN (
           'liquidation', 'receivership', 'administration', 'insolvency-proceedings', 'voluntary-arrangement'
       ), false) AS insolvent,
       linked_company_status = 'dissolved' AS dissolved
FROM flatten_appointments
WHERE linked_company_number IS NOT NULL
