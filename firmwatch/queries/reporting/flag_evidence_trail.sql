WITH company AS (
    SELECT bulk.*, live
    FROM clean_companies AS bulk
    LEFT JOIN flatten_profiles AS live USING (company_number)
), worst AS (
    SELECT company_number, officer_id, classification
    FROM serving_rows
    JOIN director_network_risk USING (officer_id)
    QUALIFY row_number() OVER (PARTITION BY company_number ORDER BY insolvent_companies DESC, officer_id) = 1
), raised(company_number, flag, weight, source, evidence) AS (
    SELECT company_number, 'f_accounts_overdue', 3, 'live', accounts_due_on::TEXT
    FROM flatten_profiles WHERE accounts_overdue
    UNION ALL SELECT company_number, 'f_accounts_overdue', 3, 'register', accounts_next_due::TEXT
    FROM company WHERE accounts_overdue AND live.accounts_overdue IS NULL
    UNION ALL SELECT company_number, 'f_conf_stmt_overdue', 2, 'live', conf_stmt_due::TEXT
    FROM flatten_profiles WHERE conf_stmt_overdue
    UNION ALL SELECT company_number, 'f_conf_stmt_overdue', 2, 'register', conf_stmt_next_due::TEXT
    FROM company WHERE conf_stmt_overdue AND live.conf_stmt_overdue IS NULL
    UNION ALL SELECT company_number, 'f_strike_off', 3, 'live', live_status
    FROM flatten_profiles WHERE live_status = 'active-proposal-to-strike-off'
    UNION ALL SELECT company_number, 'f_insolvency_history', 3, 'live',
                     if(has_insolvency_history, 'has_insolvency_history', 'has_been_liquidated')
    FROM flatten_profiles WHERE has_insolvency_history OR has_been_liquidated
    UNION ALL SELECT company_number, 'f_dormant', 2, 'live', company_type
    FROM flatten_profiles WHERE company_type = 'dormant'
    UNION ALL SELECT company_number, 'f_officer_turnover', 2, 'live', recent_officer_changes::TEXT
    FROM officer_turnover WHERE recent_officer_changes >= 3
    UNION ALL SELECT company_number, 'f_new_watched_sector', 1, if(live.date_of_creation IS NULL, 'register', 'live'),
                     ifnull(live.date_of_creation, incorporation_date)::TEXT AS formed
    FROM company WHERE formed >= '2025-07-21' AND sic_code IN ('64999', '68209', '82990', '96090', '64209')
    UNION ALL SELECT company_number, 'f_' || classification, if(classification LIKE '%high', 3, 2),
                     'history', officer_id
    FROM worst WHERE classification <> 'none'
    UNION ALL SELECT company_number, 'f_going_concern', 3, 'accounts', going_concern_ev
    FROM flag_extraction_run WHERE going_concern
    UNION ALL SELECT company_number, 'f_auditor_resignation', 3, 'accounts', auditor_resign_ev
    FROM flag_extraction_run WHERE auditor_resignation
    UNION ALL SELECT company_number, 'f_related_party', 2, 'accounts', related_party_ev
    FROM flag_extraction_run WHERE related_party
)
SELECT * FROM raised SEMI JOIN company USING (company_number)
