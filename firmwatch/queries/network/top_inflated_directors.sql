SELECT officer_id, (row_number() OVER (ORDER BY tenths DESC, officer_id))::INT AS position,
       dissolved_companies, insolvent_companies, adverse_companies, tenths / 10 AS adverse_to_insolvent_x
FROM (SELECT *, (20 * adverse_companies + insolvent_companies) // (2 * insolvent_companies) AS tenths
      FROM calibration_profile
      WHERE insolvent_companies > 0)
QUALIFY position <= 5
