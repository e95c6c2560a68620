-- Each step replaces an input table, for all that follows, with what its job and the purge would leave.
-- Histories need no purging here, as one that serves no remaining company cannot reach a score.
WITH sample_targets AS (
    SELECT * FROM rotated_sample
), company_enrichment AS (
    SELECT * EXCLUDE (is_new) FROM {company_enrichment_run} SEMI JOIN sample_targets USING (company_number)
), officer_appointments AS (
    SELECT officer_id, officer_name, appointments FROM officer_appointments
    UNION ALL
    SELECT officer_id, officer_name, body FROM chained_pages JOIN {pending_officers} USING (officer_id)
), accounts_pdfs AS (
    SELECT company_number, pdf_sha256 AS pdf_bytes
    FROM {accounts_pdf_run} SEMI JOIN sample_targets USING (company_number)
)
SELECT * FROM {risk_fact_build}
