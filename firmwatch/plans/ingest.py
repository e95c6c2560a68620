"""Jobs that ingest the register download and the fetcher's logs into the bronze tables.

Each of the four enrichment jobs is incremental and commits its new rows atomically, so it can be
interrupted at any point and rerun. Skipped records are listed, with the reason, in a report table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmwatch.operators import documents, histories, quality, responses, worklists
from firmwatch.operators.register_files import COMMON_NULL_TOKENS, parse_register
from firmwatch.operators.skew import filter_by_keys
from firmwatch.plans.book import TableCatalog
from firmwatch.plans.pending import (
    get_company_targets,
    get_document_targets,
    get_officer_targets,
)
from firmwatch.session import checkpoint
from firmwatch.sources.catalog import empty_table
from firmwatch.sources.downloads import read_accounts_pdfs, read_register_lines


def load_register(
    book: TableCatalog,
    download: str | None = None,
    rows_per_file: int | None = None,
    null_tokens: Sequence[str] = (),
) -> None:
    """Overwrite the raw register from the CSV files under ``download``, or by default from the landed lines.

    Values in ``null_tokens`` are stored as null. There are none by default, so a company may be named NA.
    """
    parsed, rejected = parse_register(
        _get_register_lines(book, download), rows_per_file, null_tokens
    )
    book.replace(
        {"companies_raw": _with_declared_columns(parsed), "rejected_lines": rejected}
    )


def preview_register(book: TableCatalog, download: str | None = None) -> DataFrame:
    """Return the rows that :func:`load_register` would store, without writing to the warehouse."""
    return _with_declared_columns(
        parse_register(_get_register_lines(book, download)).rows
    )


def profile_register(
    book: TableCatalog,
    download: str | None = None,
    null_tokens: Sequence[str] = COMMON_NULL_TOKENS,
) -> DataFrame:
    """Profile each column of the new download and the stored register, showing what ``null_tokens`` would nullify."""
    snapshots = {
        "stored": book["companies_raw"],
        "download": preview_register(book, download),
    }
    return quality.profile_columns(
        snapshots, empty_table(book.spark, "companies_raw").columns, null_tokens
    )


def draw_sample(
    book: TableCatalog, seed: str, size: int = worklists.SAMPLE_SIZE
) -> None:
    """Replace the list of companies to enrich with a reproducible random sample of the register."""
    book.replace(
        {
            "sample_targets": worklists.draw_seeded_sample(
                book["companies_raw"], "companynumber", seed, size
            )
        }
    )


def enrich_companies(book: TableCatalog, limit: int | None = None) -> None:
    """Store the three API payloads of each pending sampled company, skipping companies that lack any of them."""
    targets = checkpoint(get_company_targets(book, limit))
    response_log = filter_by_keys(
        book["api_responses"], targets.toDF("request_key"), spread_by="response_id"
    )
    book.append("company_enrichment", responses.assemble_enrichment(response_log))
    skipped = targets.join(book["company_enrichment"], "company_number", "left_anti")
    book.replace(
        {
            "skipped_companies": responses.diagnose_skipped_companies(
                skipped, response_log
            )
        }
    )


def merge_enrichment(book: TableCatalog) -> None:
    """Upsert every company, sampled or not, with three final responses that are newer than its stored row."""
    updates = responses.assemble_enrichment(book["api_responses"])
    book.upsert(
        "company_enrichment",
        responses.filter_newer_updates(updates, book["company_enrichment"]),
    )


def store_histories(book: TableCatalog, limit: int | None = None) -> None:
    """Store the appointment history of each pending officer, unless any page request was throttled or failed."""
    targets = checkpoint(get_officer_targets(book, limit))
    request_keys = targets.selectExpr("officer_id AS request_key")
    response_log = filter_by_keys(
        book["api_responses"], request_keys, spread_by="response_id"
    )
    page_chains = checkpoint(histories.build_page_chains(response_log))
    book.write(
        append={
            "officer_appointments": histories.build_history_rows(
                page_chains, targets, response_log
            )
        },
        replace={"history_problems": histories.history_problems(page_chains, targets)},
    )


def store_accounts_text(
    book: TableCatalog, company: str | None = None, limit: int | None = None
) -> None:
    """Store the latest accounts text for each company that has none, or record that no text is available."""
    targets = checkpoint(
        get_document_targets(book, "accounts_documents", company=company, limit=limit)
    )
    candidates = checkpoint(
        documents.build_text_candidates(targets, _get_document_responses(book, targets))
    )
    skipped = candidates.filter("problem IS NOT NULL").select(
        "company_number", "problem"
    )
    book.write(
        append={"accounts_documents": responses.filter_valid_candidates(candidates)},
        replace={"skipped_texts": skipped},
    )


def store_accounts_pdfs(
    book: TableCatalog, company: str | None = None, limit: int | None = None
) -> None:
    """Store the latest accounts PDF of each sampled company that has none."""
    targets = checkpoint(
        get_document_targets(
            book, "accounts_pdfs", book["sample_targets"], company, limit
        )
    )
    response_log = _get_document_responses(book, targets)
    pdfs = responses.filter_valid_candidates(
        documents.build_pdf_candidates(targets, response_log)
    )
    book.store_pdfs(book.append, pdfs, targets.select("company_number"))
    skipped = targets.join(book["pdf_digests"], "company_number", "left_anti")
    book.replace(
        {"refused_pdfs": documents.diagnose_missing_pdfs(skipped, response_log)}
    )


def import_accounts_pdfs(book: TableCatalog, folder: str) -> None:
    """Upsert the PDF files in ``folder``, treating each as its company's latest accounts."""
    pdfs = read_accounts_pdfs(book.spark, folder, book["latest_accounts"])
    book.store_pdfs(book.upsert, pdfs, checkpoint(pdfs.select("company_number")))


def _get_register_lines(book: TableCatalog, download: str | None) -> DataFrame:
    return (
        book["register_lines"]
        if download is None
        else read_register_lines(book.spark, download)
    )


def _with_declared_columns(df: DataFrame) -> DataFrame:
    """Align to the declared schema, filling missing columns with null and keeping extra columns at the end."""
    return empty_table(df.sparkSession, "companies_raw").unionByName(
        df, allowMissingColumns=True
    )


def _get_document_responses(book: TableCatalog, targets: DataFrame) -> DataFrame:
    return filter_by_keys(
        book["document_responses"],
        targets.select("doc_url").distinct(),
        spread_by="response_id",
    )
