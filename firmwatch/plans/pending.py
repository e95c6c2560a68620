"""Work lists that tell the fetcher what to request next."""

from functools import partial

from pyspark.sql import DataFrame

from firmwatch.operators import worklists
from firmwatch.operators.documents import latest_accounts
from firmwatch.operators.merge import union_all
from firmwatch.operators.ranking import limit_rows, with_position_in_group
from firmwatch.operators.skew import filter_by_keys
from firmwatch.plans.book import TableCatalog, load_flattened_table
from firmwatch.session import checkpoint, run_concurrently


def get_company_targets(book: TableCatalog, limit: int | None = None) -> DataFrame:
    """Return the sampled companies with no stored enrichment."""
    return worklists.pending_companies(
        book["companies_raw"], book["company_enrichment"], book["sample_targets"], limit
    )


def get_officer_targets(book: TableCatalog, limit: int | None = None) -> DataFrame:
    """Return the active officers of sampled companies who have no stored appointment history."""
    appointments = load_flattened_table(book, "officers", worklists.OFFICER_COLUMNS)
    return worklists.pending_officers(
        appointments, book["officer_appointments"], book["sample_targets"], limit
    )


def get_document_targets(
    book: TableCatalog,
    table_name: str,
    sample: DataFrame | None = None,
    company: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest accounts missing from ``table_name``. Only the pending companies' filings are parsed."""
    enrichment = book["company_enrichment"]
    pending = checkpoint(
        worklists.pending_documents(
            enrichment.select("company_number"), book[table_name], sample, company
        )
    )
    return limit_rows(
        latest_accounts(filter_by_keys(enrichment, pending)),
        worklists.newest_first_order(),
        limit,
    )


def build_company_work_list(book: TableCatalog) -> DataFrame:
    """Return the companies to fetch, ordered and assigned to batches."""
    return worklists.assign_batches(
        get_company_targets(book), ["company_number"], worklists.COMPANY_BATCH_SIZE
    )


def build_officer_work_list(book: TableCatalog) -> DataFrame:
    """Return the officers whose history needs fetching, ordered and assigned to batches."""
    return worklists.assign_batches(
        get_officer_targets(book), ["officer_id"], worklists.OFFICER_BATCH_SIZE
    )


def build_document_work_list(book: TableCatalog) -> DataFrame:
    """Return the accounts to fetch as text (any company) and as PDF (sampled only), ranked newest first per kind."""
    pending_by_kind = {
        "text": worklists.pending_documents(
            book["latest_accounts"], book["accounts_documents"]
        ),
        "pdf": worklists.pending_documents(
            book["latest_accounts"], book["accounts_pdfs"], book["sample_targets"]
        ),
    }
    all_pending = union_all(
        pending.selectExpr(f"'{kind}' AS kind", "*")
        for kind, pending in pending_by_kind.items()
    )
    return with_position_in_group(
        all_pending, "kind", worklists.newest_first_order()
    ).select(
        "kind", "company_number", "position", "filing_date", "description", "doc_url"
    )


def write_work_lists(book: TableCatalog) -> None:
    """Overwrite the fetcher's lists of pending companies, officers and documents."""
    builders = {
        "pending_companies": build_company_work_list,
        "pending_officers": build_officer_work_list,
        "pending_documents": build_document_work_list,
    }
    work_lists = run_concurrently(
        book.spark, [partial(build, book) for build in builders.values()]
    )
    book.replace(dict(zip(builders, work_lists, strict=True)))


def pending_work(book: TableCatalog) -> DataFrame:
    """Return the fetches and extractions still needed for complete scores, as ``kind`` and ``work_key``."""
    pending_extractions = (
        book["pdf_digests"]
        .select("company_number")
        .join(book["extracted_flags"], "company_number", "left_anti")
    )
    pending_by_kind = {
        "company": get_company_targets(book),
        "officer": get_officer_targets(book).select("officer_id"),
        "pdf": get_document_targets(
            book, "accounts_pdfs", book["sample_targets"]
        ).select("company_number"),
        "extraction": pending_extractions,
    }
    return union_all(
        keys.toDF("work_key").selectExpr(f"'{kind}' AS kind", "work_key")
        for kind, keys in pending_by_kind.items()
    )
