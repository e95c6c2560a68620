WITH scored AS (
    SELECT company_number, company_name, company_status, sic_code,
           list(coalesce(flag, '')) AS raised, coalesce(sum(weight), 0)::INT AS risk_score
    FROM clean_companies
    LEFT JOIN flag_evidence_trail USING (company_number)
    GROUP BY ALL
)
SELECT company_number, company_name, company_status, sic_code,
       company_number IN (SELECT company_number FROM flatten_profiles) AS is_enriched,
       company_number IN (SELECT company_number FROM flag_extraction_run) AS is_ai_extracted,
       'f_accounts_overdue' IN raised AS f_accounts_overdue,
       'f_conf_stmt_overdue' IN raised AS f_conf_stmt_overdue,
       'f_strike_off' IN raised AS f_strike_off,
       'f_insolvency_history' IN raised AS f_insolvency_history,
       'f_dormant' IN raised AS f_dormant,
       'f_officer_turnover' IN raised AS f_officer_turnover,
       'f_new_watched_sector' IN raised AS f_new_watched_sector,
       'f_network_risk_high' IN raised AS f_network_risk_high,
       'f_network_risk_medium' IN raised AS f_network_risk_medium,
       'f_going_concern' IN raised AS f_going_concern,
       'f_auditor_resignation' IN raised AS f_auditor_resignation,
       'f_related_party' IN raised AS f_related_party,
       risk_score, ['None', 'Low', 'Low', 'Medium', 'Medium', 'Medium', 'High'][1 + least(risk_score, 6)] AS risk_tier
FROM scored
