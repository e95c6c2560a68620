SELECT flag, weight, count(*) AS companies, count(*) FILTER (rest = 0) AS only_flag,
       count(*) FILTER (rest < MAP {'High': 6, 'Medium': 3, 'Low': 1}[risk_tier]) AS would_drop_tier,
       count(*) FILTER (risk_score >= 6 AND rest < 6) AS would_leave_high
FROM (SELECT *, risk_score - weight AS rest FROM flag_evidence_trail JOIN risk_fact_build USING (company_number))
GROUP BY flag, weight
