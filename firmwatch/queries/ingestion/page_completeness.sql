SELECT officer_id, officer_name, total_results,
       coalesce(len(try(json_extract(appointments, '$.items[*]'))), 0) AS item_count,
       total_results IS NULL OR item_count >= total_results AS pages_complete
FROM officer_appointments
