SELECT company_number, live ->> 'company_name' AS company_name,
       live ->> 'company_status' AS live_status, live ->> 'type' AS company_type,
       try_cast(live ->> '$.accounts.next_accounts.due_on' AS DATE) AS accounts_due_on,
       try_cast(live ->> '$.accounts.next_accounts.overdue' AS BOOLEAN) AS accounts_overdue,
       live ->> '$.accounts.last_accounts.type' AS last_accounts_type,
       try_cast(live ->> '$.confirmation_statement.next_due' AS DATE) AS conf_stmt_due,
       try_cast(live ->> '$.confirmation_statement.overdue' AS BOOLEAN) AS conf_stmt_overdue,
       try_cast(live ->> 'has_insolvency_history' AS BOOLEAN) AS has_insolvency_history,
       try_cast(live ->> 'has_charges' AS BOOLEAN) AS has_charges,
       try_cast(live ->> 'has_been_liquidated' AS BOOLEAN) AS has_been_liquidated,
       try_cast(live ->> 'date_of_creation' AS DATE) AS date_of_creation,
       try_cast(board ->> 'active_count' AS INT) AS active_officer_count,
       try_cast(board ->> 'resigned_count' AS INT) AS resigned_officer_count,
       try_cast(board ->> 'total_results' AS INT) AS total_officer_count,
       total_officer_count > try_cast(board ->> 'items_per_page' AS INT) AS officers_truncated,
       fetched_at
FROM (SELECT *, try_cast(profile AS JSON) AS live, try_cast(officers AS JSON) AS board FROM company_enrichment)
WHERE profile IS NOT NULL
