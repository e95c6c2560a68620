SELECT CASE WHEN company_number NOT IN (SELECT company_number FROM flatten_officers) THEN 'no_officers'
            WHEN company_number NOT IN (SELECT company_number FROM flatten_officers WHERE is_active_officer)
                THEN 'no_active_officer'
            WHEN company_number NOT IN (SELECT company_number FROM human_rows WHERE is_active_officer)
                THEN 'no_human_officer'
            WHEN company_number NOT IN (SELECT company_number FROM serving_rows) THEN 'no_officer_id'
            WHEN company_number NOT IN (SELECT company_number FROM network_risk_build) THEN 'no_history'
            ELSE 'assessable' END AS reason,
       count(*) AS companies, count(*) FILTER (officers_truncated) AS truncated_lists,
       count(*) / sum(count(*)) OVER () AS share
FROM flatten_profiles
GROUP BY 1
