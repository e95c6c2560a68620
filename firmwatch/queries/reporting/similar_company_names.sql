WITH keyed AS (
    SELECT company_number, company_status,
           array_to_string([upper(word) FOR word IN regexp_extract_all(company_name, '[A-Za-z0-9]+')
                            IF upper(word) NOT IN ('LIMITED', 'LTD', 'PLC', 'LLP')], ' ') AS name
    FROM clean_companies
), posting AS (
    SELECT company_number, company_status, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM (SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, len(name) - 1)]) AS trigrams FROM keyed)
)
SELECT failed.company_number AS failed_number, active.company_number AS active_number,
       count(*) / (failed.size + active.size - count(*)) AS similarity
FROM posting AS failed
JOIN posting AS active USING (trigram)
WHERE failed.company_status IN ('Liquidation', 'In Administration', 'Receivership', 'Voluntary Arrangement')
  AND active.company_status = 'Active'
GROUP BY failed_number, active_number, failed.size, active.size
HAVING 5 * count(*) >= 4 * (failed.size + active.size - count(*))
