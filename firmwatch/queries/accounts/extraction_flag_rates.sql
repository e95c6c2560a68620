WITH kept AS (
    SELECT *, count(DISTINCT prompt_version) FILTER (prompt_version IN ('v1', 'v2'))
                  OVER (PARTITION BY company_number) = 2 AS paired
    FROM accepted_replies
    WHERE company_number IS NOT NULL AND prompt_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_number, prompt_version ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT prompt_version, flag, count(*) AS companies,
       count(*) FILTER (fired) AS flagged, flagged / companies AS flag_rate,
       count(*) FILTER (paired) AS paired_companies, count(*) FILTER (paired AND fired) AS paired_flagged
FROM (SELECT prompt_version, paired, unnest(['going_concern', 'auditor_resignation', 'related_party']) AS flag,
             unnest([going_concern, auditor_resignation, related_party]) AS fired
      FROM kept)
GROUP BY prompt_version, flag
