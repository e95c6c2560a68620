WITH readers AS (SELECT 'model' AS reader), predictions AS (SELECT 'model' AS reader, * FROM flag_extraction_run)
SELECT * EXCLUDE (reader) FROM {metrics_of_predictions}
