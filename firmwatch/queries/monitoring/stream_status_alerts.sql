WITH observation AS (
    SELECT response_id, request_key AS company_number, fetched_at, body ->> 'company_status' AS new_status
    FROM judged_responses
    WHERE endpoint = 'profile' AND new_status IS NOT NULL
)
SELECT response_id, company_number, seen.fetched_at,
       lag(new_status, 1, live_status) OVER (PARTITION BY company_number ORDER BY seen.fetched_at, response_id)
           AS old_status,
       new_status,
       new_status IN ('active-proposal-to-strike-off', 'liquidation', 'receivership', 'administration',
                      'insolvency-proceedings', 'voluntary-arrangement') AS is_distress
FROM observation AS seen
LEFT JOIN company_enrichment AS stored USING (company_number)
LEFT JOIN flatten_profiles USING (company_number)
WHERE (seen.fetched_at > stored.fetched_at) IS NOT FALSE
QUALIFY old_status <> new_status
