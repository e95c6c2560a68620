WITH readers AS (SELECT 'rules' AS reader), predictions AS (SELECT 'rules' AS reader, * FROM extract_disclosures)
SELECT * EXCLUDE (reader) FROM {metrics_of_predictions}
