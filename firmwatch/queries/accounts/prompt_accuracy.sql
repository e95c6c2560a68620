WITH predictions AS (
    SELECT prompt_version AS reader, *
    FROM accepted_replies
    SEMI JOIN extraction_labels USING (company_number)
    WHERE prompt_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_number, prompt_version ORDER BY called_at DESC, call_id DESC) = 1
), readers AS (
    SELECT DISTINCT reader FROM predictions
)
SELECT reader AS prompt_version, * EXCLUDE (reader) FROM {metrics_of_predictions}
