SELECT accounts_kind, flag, count(*) AS companies, count(*) FILTER (fired) AS flagged, flagged / companies AS flag_rate
FROM (SELECT accounts_kind, unnest(['going_concern', 'auditor_resignation', 'related_party']) AS flag,
             unnest([going_concern, auditor_resignation, related_party]) AS fired
      FROM flag_extraction_run)
GROUP BY accounts_kind, flag
