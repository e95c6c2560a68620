SELECT officer_id, (row_number() OVER (ORDER BY total_companies DESC, officer_id))::INT AS position,
       total_companies, insolvent_companies, dissolved_companies
FROM calibration_profile
QUALIFY position <= 5
