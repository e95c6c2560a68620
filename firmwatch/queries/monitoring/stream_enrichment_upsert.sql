-- Unsettled responses never undo anything, so this is the batch merge of the settled ones alone.
WITH api_responses AS (SELECT * EXCLUDE (outcome) FROM judged_responses WHERE outcome IN ('ok', 'absent'))
SELECT * EXCLUDE (action) FROM {enrichment_upsert}
