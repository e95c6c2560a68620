SELECT person.*, insolvent_companies, classification AS network_classification
FROM (SELECT officer_id, max(officer_name) AS officer_name, max(nationality) AS nationality,
             max(dob_year) AS dob_year, max(dob_month) AS dob_month,
             count(DISTINCT company_number) AS appointments_in_book
      FROM human_rows
      WHERE officer_id IS NOT NULL
      GROUP BY ALL) AS person
LEFT JOIN director_network_risk USING (officer_id)
