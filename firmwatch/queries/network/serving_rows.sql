SELECT * FROM human_rows WHERE is_active_officer AND officer_id IS NOT NULL
