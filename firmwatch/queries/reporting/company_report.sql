SELECT company_number, dim.company_name, dim.company_status, company_type, post_town, date_of_creation, sic_description,
       risk_score, risk_tier, fact.is_enriched, is_ai_extracted,
       if(f_accounts_overdue, 1, 0) AS flag_accounts_overdue, if(f_conf_stmt_overdue, 1, 0) AS flag_conf_overdue,
       if(f_strike_off, 1, 0) AS flag_strike_off, if(f_insolvency_history, 1, 0) AS flag_insolvency,
       if(f_dormant, 1, 0) AS flag_dormant, if(f_officer_turnover, 1, 0) AS flag_officer_turnover,
       if(f_network_risk_high, 1, 0) AS flag_network_high, if(f_network_risk_medium, 1, 0) AS flag_network_medium,
       if(f_going_concern, 1, 0) AS flag_going_concern, if(f_auditor_resignation, 1, 0) AS flag_auditor_resignation,
       if(f_related_party, 1, 0) AS flag_related_party
FROM risk_fact_build AS fact
LEFT JOIN dim_sic USING (sic_code)
JOIN star_schema_build AS dim USING (company_number)
