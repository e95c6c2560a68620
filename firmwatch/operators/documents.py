"""Find each company's latest accounts filing and validate the downloaded documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.markup import strip_markup_column
from firmwatch.functions.payloads import parse_items, parse_object
from firmwatch.functions.pdf import is_pdf
from firmwatch.functions.sql import evaluate_once, is_in
from firmwatch.functions.values import parse_iso_date
from firmwatch.operators.merge import deduplicate_by_max
from firmwatch.operators.responses import RECENCY_ORDER
from firmwatch.operators.skew import filter_by_keys, salted_join

METADATA_MEDIA_TYPE = "application/json"
XHTML_MEDIA_TYPE = "application/xhtml+xml"
PDF_MEDIA_TYPE = "application/pdf"

_LINKED_FILING_FIELDS = "date STRING, category STRING, description STRING, links STRUCT<document_metadata STRING>"


def latest_accounts(enrichment: DataFrame) -> DataFrame:
    """Return each company's latest accounts filing with a document URL. An undated filing ranks as the latest."""
    filings_expr = parse_items("filing_history", _LINKED_FILING_FIELDS)
    sort_keys = "-unix_date(filing_date) AS age, doc_url, description IS NULL AS undescribed, description"
    return (
        enrichment.filter("company_number IS NOT NULL")
        .selectExpr("company_number", f"inline({filings_expr})")
        .filter("category = 'accounts' AND links.document_metadata IS NOT NULL")
        .selectExpr(
            "*",
            f"{parse_iso_date('date')} AS filing_date",
            "links.document_metadata AS doc_url",
        )
        .groupBy("company_number")
        .agg(F.expr(f"min(struct({sort_keys}, filing_date)) AS best"))
        .selectExpr(
            "company_number", "best.filing_date", "best.description", "best.doc_url"
        )
    )


def find_outdated_documents(
    latest_accounts: DataFrame, texts: DataFrame, pdfs: DataFrame
) -> DataFrame:
    """Return stored accounts superseded by a newer filing. The fetch jobs skip any company with a stored row."""

    def select_stored_dates(documents: DataFrame, kind: str) -> DataFrame:
        return documents.selectExpr(
            f"'{kind}' AS kind", "company_number", "filing_date AS stored_date"
        )

    return (
        select_stored_dates(texts, "text")
        .unionByName(select_stored_dates(pdfs, "pdf"))
        .join(latest_accounts, "company_number")
        .filter("filing_date > stored_date")
        .selectExpr(
            "kind",
            "company_number",
            "stored_date",
            "filing_date AS latest_date",
            "datediff(filing_date, stored_date) AS days_behind",
            "doc_url",
        )
    )


def extract_document_text(responses: DataFrame) -> DataFrame:
    """Extract the plain text of every successfully downloaded XHTML document."""
    xhtml_responses = responses.filter(
        f"media_type = '{XHTML_MEDIA_TYPE}' AND status = 200"
    ).select("response_id", "doc_url", "payload")
    return (
        xhtml_responses.dropDuplicates(["response_id"])
        .withColumn("doc_text", strip_markup_column(F.col("payload")))
        .selectExpr(
            "response_id", "doc_url", "doc_text", "length(doc_text) AS char_count"
        )
    )


def choose_document_format(responses: DataFrame) -> DataFrame:
    """Choose the best available format per document URL: ``xhtml``, then ``pdf_only``, otherwise null.

    ``problem`` is set when the downloads so far cannot determine the format; ``markup`` holds the XHTML bytes.
    """
    listing_expr = parse_object(
        "if(metadata.status = 200, CAST(metadata.payload AS STRING), NULL)",
        "resources MAP<STRING, STRING>",
    )
    offers_xhtml, offers_pdf = (
        f"map_contains_key(listing.resources, '{media_type}')"
        for media_type in (XHTML_MEDIA_TYPE, PDF_MEDIA_TYPE)
    )
    has_xhtml = f"{offers_xhtml} AND xhtml.status = 200"
    return (
        _get_latest_downloads(
            responses, metadata=METADATA_MEDIA_TYPE, xhtml=XHTML_MEDIA_TYPE
        )
        .withColumn("listing", F.expr(evaluate_once(listing_expr)))
        .selectExpr(
            "doc_url",
            f"CASE WHEN {has_xhtml} THEN 'xhtml' WHEN {offers_pdf} THEN 'pdf_only' END AS doc_format",
            f"""CASE
                WHEN metadata.status IS NULL THEN 'metadata_not_landed'
                WHEN metadata.status = 200 AND listing IS NULL THEN 'metadata_unreadable'
                WHEN {offers_xhtml} AND xhtml.status IS NULL THEN 'xhtml_not_landed'
            END AS problem""",
            f"if({has_xhtml}, xhtml.payload, NULL) AS markup",
            f"greatest(metadata.fetched_at, if({offers_xhtml}, xhtml.fetched_at, NULL)) AS fetched_at",
        )
    )


def build_text_candidates(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one text table row per target, with ``problem`` set if the target must stay pending.

    A document known to be unavailable as text also gets a row, so that it isn't retried.
    """
    formats = choose_document_format(responses)
    return (
        salted_join(targets, formats, "doc_url", spread_by="company_number", how="left")
        .withColumn("text", strip_markup_column(F.col("markup")))
        .selectExpr(
            "company_number",
            "filing_date",
            "description AS accounts_type",
            "doc_format",
            "if(doc_format = 'xhtml', text, NULL) AS doc_text",
            "length(text) AS char_count",
            "fetched_at",
            "if(fetched_at IS NULL, 'metadata_not_landed', problem) AS problem",
        )
    )


def build_pdf_candidates(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one PDF table row per target, with ``problem`` set if its latest download is missing or invalid."""
    downloads = _get_latest_downloads(responses, pdf=PDF_MEDIA_TYPE)
    return salted_join(
        targets, downloads, "doc_url", spread_by="company_number", how="left"
    ).selectExpr(
        "company_number",
        "filing_date",
        "description AS accounts_type",
        "pdf.payload AS pdf_bytes",
        "octet_length(pdf.payload) AS size_bytes",
        "pdf.fetched_at",
        f"""CASE
            WHEN pdf.status IS NULL THEN 'not_landed'
            WHEN pdf.status <> 200 THEN concat('status_', pdf.status)
            WHEN NOT {is_pdf('pdf.payload')} THEN 'not_a_pdf'
        END AS problem""",
    )


def diagnose_missing_pdfs(
    pending_targets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Report why :func:`build_pdf_candidates` found no valid PDF for each pending target, without rereading payloads."""
    return build_pdf_candidates(
        pending_targets, responses.withColumn("payload", F.lit(b""))
    ).select("company_number", "problem")


def pdf_digests(pdfs: DataFrame, companies: DataFrame | None = None) -> DataFrame:
    """Compute the SHA-256 digest of each non-null PDF, optionally restricted to ``companies``."""
    selected_pdfs = pdfs if companies is None else filter_by_keys(pdfs, companies)
    return selected_pdfs.filter("pdf_bytes IS NOT NULL").selectExpr(
        "company_number", "sha2(pdf_bytes, 256) AS pdf_sha256"
    )


def find_scans_to_upsert(scans: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Return the ``scan_id`` of each company's latest valid scan if it must be ``inserted`` or ``updated`` in ``pdfs``."""
    valid_scans = scans.filter(is_pdf("pdf_bytes")).select(
        "company_number", "fetched_at", "scan_id"
    )
    return (
        deduplicate_by_max(valid_scans, ["company_number"])
        .join(
            pdfs.selectExpr("company_number", "fetched_at AS stored_at"),
            "company_number",
            "left",
        )
        .filter("stored_at IS NULL OR fetched_at > stored_at")
        .selectExpr(
            "company_number",
            "scan_id",
            "if(stored_at IS NULL, 'inserted', 'updated') AS action",
        )
    )


def build_scan_pdf_rows(scans: DataFrame, scans_to_upsert: DataFrame) -> DataFrame:
    """Build PDF table rows for ``scans_to_upsert``, leaving the PDF bytes unchanged."""
    return (
        filter_by_keys(scans, scans_to_upsert.select("scan_id"))
        .dropDuplicates(["scan_id"])
        .withColumn("size_bytes", F.octet_length("pdf_bytes"))
        .select(
            "company_number",
            "filing_date",
            "accounts_type",
            "pdf_bytes",
            "size_bytes",
            "fetched_at",
        )
    )


def refused_scans(scans: DataFrame) -> DataFrame:
    """Return the distinct scans that are not PDFs, with the rejection reason in ``problem``."""
    problem_expr = "if(octet_length(pdf_bytes) > 0, 'not_a_pdf', 'empty') AS problem"
    return (
        scans.filter(f"NOT {is_pdf('pdf_bytes')}")
        .selectExpr("scan_id", "company_number", problem_expr)
        .distinct()
    )


def _get_latest_downloads(responses: DataFrame, **media_types: str) -> DataFrame:
    """Return one row per document URL, with the latest download of each named media type as a nullable struct."""
    download_struct = f"struct({', '.join(RECENCY_ORDER)}, status, payload)"
    agg_exprs = (
        f"max(if(media_type = '{media_type}', {download_struct}, NULL)) AS {name}"
        for name, media_type in media_types.items()
    )
    return (
        responses.filter(is_in("media_type", media_types.values()))
        .groupBy("doc_url")
        .agg(*map(F.expr, agg_exprs))
    )
