-- Scores the predictions of each of the readers. The including statement defines both relations.
WITH pair AS (
    SELECT reader, unnest(['going_concern', 'auditor_resignation', 'related_party']) AS judged,
           unnest([going_concern, auditor_resignation, related_party]) IS TRUE AS said, unnest(truths) AS truth
    FROM predictions
    JOIN (SELECT company_number,
                 [max(going_concern_true), max(auditor_resignation_true), max(related_party_true)] AS truths
          FROM extraction_labels
          GROUP BY company_number) USING (company_number)
), matrix AS (
    SELECT expected.reader, flag, count(*) FILTER (said AND truth) AS tp, count(*) FILTER (said AND NOT truth) AS fp,
           count(*) FILTER (NOT said AND truth) AS fn, count(*) FILTER (NOT said AND NOT truth) AS tn
    FROM (SELECT reader, unnest(['going_concern', 'auditor_resignation', 'related_party', 'micro']) AS flag
          FROM readers) AS expected
    LEFT JOIN pair ON pair.reader = expected.reader AND flag IN (judged, 'micro')
    GROUP BY expected.reader, flag
)
SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, recall >= 0.85 AND "precision" >= 0.70 AS passed
FROM matrix
