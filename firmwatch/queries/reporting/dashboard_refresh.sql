SELECT count(*) AS total_companies, count(*) FILTER (risk_tier = 'High') AS high_risk,
       count(*) FILTER (risk_tier = 'Medium') AS medium_risk, high_risk / nullif(total_companies, 0) AS high_risk_share,
       count(*) FILTER (f_going_concern OR f_auditor_resignation OR f_related_party) AS ai_flagged_companies
FROM risk_fact_build
