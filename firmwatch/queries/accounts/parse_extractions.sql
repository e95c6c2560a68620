WITH judged AS (
    SELECT DISTINCT call_id, company_number, prompt_version,
           try_cast(replace(replace(response, '```json', ''), '```', '') AS JSON) AS parsed,
           CASE WHEN response IS NULL THEN 'no_reply'
                WHEN json_type(parsed) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN false IN json_exists(parsed, [
                    '$.going_concern.present', '$.going_concern.evidence',
                    '$.auditor_resignation.present', '$.auditor_resignation.evidence',
                    '$.related_party.present', '$.related_party.evidence']) THEN 'missing_field'
                ELSE 'accepted' END AS outcome,
           if(outcome = 'accepted', parsed, NULL) AS reply,
           MAP {'true': true, 'false': false} AS truth
    FROM model_calls
    WHERE query_type = 'extraction'
)
SELECT call_id, company_number, prompt_version, outcome,
       truth[reply ->> '$.going_concern.present'] AS going_concern,
       reply ->> '$.going_concern.evidence' AS going_concern_ev,
       truth[reply ->> '$.auditor_resignation.present'] AS auditor_resignation,
       reply ->> '$.auditor_resignation.evidence' AS auditor_resign_ev,
       truth[reply ->> '$.related_party.present'] AS related_party,
       reply ->> '$.related_party.evidence' AS related_party_ev,
       if(reply IS NULL, NULL, coalesce(reply ->> 'accounts_kind', 'unknown')) AS accounts_kind
FROM judged
