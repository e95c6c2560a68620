"""Queries for loading the register, building fetch work lists and ingesting landed responses."""

from pyspark.sql import DataFrame, SparkSession

from firmwatch.operators import documents, histories, responses
from firmwatch.operators.register_files import parse_register
from firmwatch.plans import ingest, pending, purge
from firmwatch.queries.settings import SAMPLE_SEED, create_book
from firmwatch.sources.catalog import empty_table


def register_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly download and return the raw register table."""
    catalog = create_book(spark, data_dir)
    ingest.load_register(catalog)
    return catalog["companies_raw"].select(empty_table(spark, "companies_raw").columns)


def rejected_register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines of the register download with their file, line number and rejection reason."""
    return parse_register(create_book(spark, data_dir)["register_lines"]).rejects


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw, store and return a seeded sample of companies to enrich."""
    catalog = create_book(spark, data_dir)
    ingest.draw_sample(catalog, SAMPLE_SEED)
    return catalog["sample_targets"]


def pending_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled companies pending enrichment, batched in fetch order."""
    return pending.build_company_work_list(create_book(spark, data_dir))


def pending_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample's officers whose appointment history is pending, batched in fetch order."""
    return pending.build_officer_work_list(create_book(spark, data_dir))


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accounts filing with a document link for each enriched company."""
    return create_book(spark, data_dir)["latest_accounts"]


def pending_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts documents pending download as text and as PDF, newest first within each kind."""
    return pending.build_document_work_list(create_book(spark, data_dir))


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all pending companies, officers, PDFs and extractions."""
    return pending.pending_work(create_book(spark, data_dir))


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each API request as usable, absent, retryable or failed."""
    return responses.triage_responses(create_book(spark, data_dir)["api_responses"])


def assemble_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one enrichment row per company whose three API responses are all resolved."""
    return responses.assemble_enrichment(create_book(spark, data_dir)["api_responses"])


def company_enrichment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending sampled companies and return the enrichment table."""
    catalog = create_book(spark, data_dir)
    existing_df = catalog["company_enrichment"]
    ingest.enrich_companies(catalog)
    return _add_is_new_column(
        catalog["company_enrichment"], existing_df, "company_number"
    )


def enrichment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed companies and return the enrichment table with each row's merge action."""
    catalog = create_book(spark, data_dir)
    existing_df = catalog["company_enrichment"].selectExpr(
        "company_number", "fetched_at AS stored_at"
    )
    ingest.merge_enrichment(catalog)
    merged_df = catalog["company_enrichment"]
    return merged_df.join(existing_df, "company_number", "left").selectExpr(
        *merged_df.columns,
        """CASE
            WHEN stored_at IS NULL THEN 'inserted' WHEN fetched_at > stored_at THEN 'updated' ELSE 'kept'
        END AS action""",
    )


def stitch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each officer's landed appointments in order, up to the first pagination gap."""
    return histories.stitch_pages(create_book(spark, data_dir)["api_responses"])


def officer_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending appointment histories and return one row per officer in the history table."""
    catalog = create_book(spark, data_dir)
    existing_df = catalog["officer_appointments"].filter(histories.IS_FIRST_PAGE)
    ingest.store_histories(catalog)
    return _add_is_new_column(
        histories.count_history_items(catalog["officer_appointments"]),
        existing_df,
        "officer_id",
    )


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored history's item count against the total reported by the API."""
    return histories.check_page_completeness(
        create_book(spark, data_dir)["officer_appointments"]
    )


def choose_document_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available format for each landed accounts document, or the reason it is unresolved."""
    formats_df = documents.choose_document_format(
        create_book(spark, data_dir)["document_responses"]
    )
    return formats_df.select("doc_url", "doc_format", "problem")


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each landed XHTML accounts document."""
    return documents.extract_document_text(
        create_book(spark, data_dir)["document_responses"]
    )


def accounts_text_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending documents and return the accounts text table."""
    catalog = create_book(spark, data_dir)
    existing_df = catalog["accounts_documents"]
    ingest.store_accounts_text(catalog)
    return _add_is_new_column(
        catalog["accounts_documents"].drop("fetched_at"), existing_df, "company_number"
    )


def accounts_pdf_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending documents and return the PDF table with a SHA-256 digest in place of the bytes."""
    catalog = create_book(spark, data_dir)
    existing_df = catalog["accounts_pdfs"]
    ingest.store_accounts_pdfs(catalog)
    digests_df = catalog["accounts_pdfs"].selectExpr(
        "company_number",
        "filing_date",
        "accounts_type",
        "size_bytes",
        "sha2(pdf_bytes, 256) AS pdf_sha256",
    )
    return _add_is_new_column(digests_df, existing_df, "company_number")


def outdated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored accounts documents superseded by a newer filing."""
    catalog = create_book(spark, data_dir)
    return documents.find_outdated_documents(
        catalog["latest_accounts"],
        catalog["accounts_documents"],
        catalog["accounts_pdfs"],
    )


def stale_rows_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge and return the rows whose company or officer is no longer in the sample."""
    catalog = create_book(spark, data_dir)
    purge.purge_stale_rows(catalog)
    return catalog["purged_rows"]


def _add_is_new_column(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    existing_keys_df = before.selectExpr(key, "true AS known")
    return after.join(existing_keys_df, key, "left").selectExpr(
        *after.columns, "known IS NULL AS is_new"
    )
