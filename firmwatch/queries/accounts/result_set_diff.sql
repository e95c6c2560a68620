WITH actual AS (
    SELECT company_number, going_concern, auditor_resignation, related_party FROM flag_extraction_run
), expected AS (
    SELECT company_number, going_concern_true, auditor_resignation_true, related_party_true FROM extraction_labels
)
SELECT 'only_actual' AS side, * FROM (FROM actual EXCEPT FROM expected)
UNION ALL
SELECT 'only_expected', * FROM (FROM expected EXCEPT FROM actual)
