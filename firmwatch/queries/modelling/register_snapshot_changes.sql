WITH next_month AS (
    WITH companies_raw AS (SELECT * FROM register_bulk_load)
    SELECT * FROM {clean_companies}
)
SELECT company_number,
       CASE WHEN a.company_number IS NULL THEN 'added' WHEN b.company_number IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       if(change = 'changed', concat_ws(',',
           if(concat(a.company_name) <> concat(b.company_name), 'company_name', NULL),
           if(concat(a.company_status) <> concat(b.company_status), 'company_status', NULL),
           if(a.postcode_key <> b.postcode_key, 'postcode_key', NULL),
           if(concat(a.post_town) <> concat(b.post_town), 'post_town', NULL),
           if(a.incorporation_date IS DISTINCT FROM b.incorporation_date, 'incorporation_date', NULL),
           if(a.accounts_next_due IS DISTINCT FROM b.accounts_next_due, 'accounts_next_due', NULL),
           if(a.conf_stmt_next_due IS DISTINCT FROM b.conf_stmt_next_due, 'conf_stmt_next_due', NULL),
           if(concat(a.sic_text) <> concat(b.sic_text), 'sic_text', NULL)), NULL) AS changed_columns,
       a.company_status AS old_status, b.company_status AS new_status
FROM clean_companies AS a
FULL JOIN next_month AS b USING (company_number)
WHERE change <> 'changed' OR changed_columns <> ''
