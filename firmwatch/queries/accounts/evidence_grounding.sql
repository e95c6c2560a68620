SELECT company_number, flag, evidence,
       CASE WHEN needle = '' THEN 'no_evidence' WHEN haystack = '' THEN 'no_text'
            WHEN contains(haystack, needle) THEN 'found' ELSE 'not_found' END AS verdict
FROM (SELECT *, lower(regexp_replace(concat(evidence), '[^[:alnum:]]', '', 'g')) AS needle,
             lower(regexp_replace(concat(doc_text), '[^[:alnum:]]', '', 'g')) AS haystack
      FROM (SELECT company_number, unnest(['going_concern', 'auditor_resignation', 'related_party']) AS flag,
                   unnest([going_concern, auditor_resignation, related_party]) AS fired,
                   unnest([going_concern_ev, auditor_resign_ev, related_party_ev]) AS evidence
            FROM flag_extraction_run)
      LEFT JOIN accounts_documents USING (company_number)
      WHERE fired)
