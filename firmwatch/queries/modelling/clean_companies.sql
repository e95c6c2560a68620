WITH typed AS (
    SELECT companynumber AS company_number, trim(companyname, ' ') AS company_name, companystatus AS company_status,
           upper(regexp_replace(coalesce(regaddress_postcode, ''), '[[:space:]]', '', 'g')) AS postcode_key,
           regaddress_posttown AS post_town,
           dates[1] AS incorporation_date, dates[2] AS accounts_next_due, dates[3] AS conf_stmt_next_due,
           nullif(string_split(siccode_sictext_1, ' - ')[1], '') AS sic_code, siccode_sictext_1 AS sic_text
    FROM (SELECT *, [if(day SIMILAR TO '\d\d?/\d\d?/\d{4}', try_strptime(day, '%d/%m/%Y')::DATE, NULL)
                     FOR day IN [incorporationdate, accounts_nextduedate, confstmtnextduedate]] AS dates
          FROM companies_raw)
    WHERE companynumber IS NOT NULL
)
SELECT *, company_status = 'Active' AS is_active,
       is_active AND accounts_next_due < DATE '2026-07-21' AS accounts_overdue,
       is_active AND conf_stmt_next_due < DATE '2026-07-21' AS conf_stmt_overdue
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY company_number
    ORDER BY company_name DESC, company_status DESC, postcode_key DESC, post_town DESC, incorporation_date DESC,
             accounts_next_due DESC, conf_stmt_next_due DESC, sic_code DESC, sic_text DESC) = 1
