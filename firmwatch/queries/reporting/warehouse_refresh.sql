-- Each step replaces an input table, for all that follows, with what its job would store.
WITH companies_raw AS (
    SELECT * FROM register_bulk_load
), company_enrichment AS (
    SELECT * EXCLUDE (is_new) FROM {company_enrichment_run}
), officer_appointments AS (
    SELECT officer_id, officer_name, appointments FROM officer_appointments
    UNION ALL
    SELECT officer_id, officer_name, body FROM chained_pages JOIN {pending_officers} USING (officer_id)
), accounts_pdfs AS (
    SELECT company_number, pdf_sha256 AS pdf_bytes FROM {accounts_pdf_run}
)
SELECT * FROM {watchlist_with_coverage}
