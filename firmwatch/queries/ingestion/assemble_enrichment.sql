SELECT request_key AS company_number,
       coalesce(max(body) FILTER (endpoint = 'profile'), 'null') AS profile,
       coalesce(max(body) FILTER (endpoint = 'officers'), 'null') AS officers,
       coalesce(max(body) FILTER (endpoint = 'filing_history'), 'null') AS filing_history,
       max(fetched_at) AS fetched_at
FROM triage_responses
WHERE start_index = 0 AND outcome IN ('ok', 'absent') AND endpoint IN ('profile', 'officers', 'filing_history')
GROUP BY request_key
HAVING count(*) = 3
