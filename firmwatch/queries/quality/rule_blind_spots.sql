WITH shown(company_number, flag, evidence) AS (
    SELECT company_number, 'f_strike_off', company_status
    FROM star_schema_build
    WHERE company_status = 'Active - Proposal to Strike off'
    UNION ALL
    SELECT company_number, 'f_insolvency_history', company_status
    FROM star_schema_build
    WHERE company_status IN (
        'liquidation', 'receivership', 'administration', 'insolvency-proceedings', 'voluntary-arrangement',
        'Liquidation', 'In Administration', 'Receivership', 'Voluntary Arrangement')
    UNION ALL
    SELECT company_number, 'f_dormant', last_accounts_type
    FROM flatten_profiles
    SEMI JOIN clean_companies USING (company_number)
    WHERE last_accounts_type = 'dormant'
)
SELECT * FROM shown ANTI JOIN flag_evidence_trail USING (company_number, flag)
