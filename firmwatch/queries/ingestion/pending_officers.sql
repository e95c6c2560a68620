SELECT officer_id, min(officer_name) AS officer_name,
       row_number() OVER (ORDER BY officer_id) AS position, (position + 499) // 500 AS batch_no
FROM serving_rows
SEMI JOIN sample_targets USING (company_number)
ANTI JOIN officer_appointments USING (officer_id)
GROUP BY officer_id
