WITH counted(check_name, affected, base) AS (
    SELECT 'officers_truncated', count(*) FILTER (officers_truncated), count(*) FROM flatten_profiles
    UNION ALL SELECT 'no_live_status', count(*) - count(live_status), count(*) FROM flatten_profiles
    UNION ALL SELECT 'not_on_register', count(*) - count(postcode_key), count(*)
    FROM flatten_profiles LEFT JOIN clean_companies USING (company_number)
    UNION ALL SELECT 'corporate_officer', count(*) FILTER (is_corporate), count(*) FROM flatten_officers
    UNION ALL SELECT 'pre_1992', count(*) FILTER (is_pre_1992), count(*) FROM flatten_officers
    UNION ALL SELECT 'no_officer_id', count(*) - count(officer_id), count(*) FROM flatten_officers
    UNION ALL SELECT 'resigned_before_appointed', count(*) FILTER (resigned_on < appointed_effective), count(*)
    FROM flatten_officers
    UNION ALL SELECT 'undated_filing', count(*) - count(filing_date), count(*) FROM flatten_filings
    UNION ALL SELECT 'incomplete_history', count(*) FILTER (NOT pages_complete), count(*) FROM officer_appointments
    UNION ALL SELECT 'status_conflict', count(*) FILTER (statuses > 1), count(*)
    FROM (SELECT count(DISTINCT linked_company_status) AS statuses
          FROM flatten_appointments
          WHERE linked_company_number IS NOT NULL
          GROUP BY linked_company_number)
)
SELECT *, affected / nullif(base, 0) AS share FROM counted
