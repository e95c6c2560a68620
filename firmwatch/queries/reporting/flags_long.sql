SELECT company_number, company_name, risk_tier, flag_name, if(weight = 3, 'High', 'Medium') AS flag_severity
FROM risk_fact_build
JOIN flag_evidence_trail USING (company_number)
-- The label of each published flag.
JOIN (VALUES ('f_accounts_overdue', 'Accounts overdue'), ('f_conf_stmt_overdue', 'Confirmation overdue'),
             ('f_strike_off', 'Strike-off proposed'), ('f_insolvency_history', 'Insolvency history'),
             ('f_dormant', 'Dormant'), ('f_officer_turnover', 'Officer turnover'),
             ('f_network_risk_high', 'Network risk (high)'), ('f_network_risk_medium', 'Network risk (medium)'),
             ('f_going_concern', 'Going concern (AI)'), ('f_auditor_resignation', 'Auditor resignation (AI)'),
             ('f_related_party', 'Related party (AI)')) AS published(flag, flag_name) USING (flag)
