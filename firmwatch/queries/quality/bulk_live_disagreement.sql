SELECT field, bulk_value, live_value, count(*) AS companies, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
FROM (SELECT unnest(['status', 'accounts_overdue', 'conf_stmt_overdue']) AS field,
             coalesce(unnest([company_status, bulk.accounts_overdue::TEXT, bulk.conf_stmt_overdue::TEXT]), '(none)')
                 AS bulk_value,
             coalesce(unnest([live_status, live.accounts_overdue::TEXT, live.conf_stmt_overdue::TEXT]), '(none)')
                 AS live_value
      FROM clean_companies AS bulk
      JOIN flatten_profiles AS live USING (company_number))
GROUP BY field, bulk_value, live_value
