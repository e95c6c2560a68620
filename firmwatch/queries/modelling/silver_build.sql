WITH board AS (
    SELECT company_number, count(*) AS listed, count(*) FILTER (is_active_officer) AS active
    FROM flatten_officers
    GROUP BY ALL
), filed AS (
    SELECT company_number, count(*) AS filings, max(filing_date) AS last_filing_date FROM flatten_filings GROUP BY ALL
)
SELECT company_number, bulk.company_number IS NOT NULL AS in_register, live.company_number IS NOT NULL AS is_enriched,
       is_active, bulk.accounts_overdue, live_status, officers_truncated,
       coalesce(listed, 0) AS officer_rows, coalesce(active, 0) AS active_officer_rows,
       coalesce(filings, 0) AS filing_rows, last_filing_date
FROM clean_companies AS bulk
FULL JOIN flatten_profiles AS live USING (company_number)
FULL JOIN board USING (company_number)
FULL JOIN filed USING (company_number)
