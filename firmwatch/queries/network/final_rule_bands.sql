SELECT count(*) FILTER (classification = 'network_risk_high') AS high,
       count(*) FILTER (classification = 'network_risk_medium') AS medium,
       high + medium AS total_flagged, count(*) AS base
FROM director_network_risk
SEMI JOIN calibration_profile USING (officer_id)
