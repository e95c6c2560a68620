SELECT officer_id, total_companies, insolvent_companies, classification, p * total_companies AS expected_insolvent,
       (insolvent_companies - expected_insolvent) / nullif(sqrt(total_companies * p * (1 - p)), 0) AS z_score,
       (classification <> 'none' AND z_score < 2) IS TRUE AS volume_only
FROM (SELECT *, sum(insolvent_companies) OVER () / sum(total_companies) OVER () AS p
      FROM director_network_risk
      WHERE total_companies > 0)
