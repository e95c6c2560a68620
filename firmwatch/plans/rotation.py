"""Job that rotates the enrichment sample of an existing warehouse."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from firmwatch.plans import build, ingest, pending, publish, purge, reading
from firmwatch.plans.book import TableCatalog, compute_fingerprint
from firmwatch.session import run_concurrently
from firmwatch.sources.exports import ExportStore


def rotate_sample(
    book: TableCatalog, exports: ExportStore, salt: str, seed: str, size: int
) -> DataFrame:
    """Draw and enrich a new sample, purge the old one, rescore and publish. Return each company's old and new scores.

    The warehouse is first built and exported in its current state as a baseline. The baseline and the purge both
    record the sample's fingerprint, so rerunning the same command resumes an interrupted rotation. The reports
    ``purged_rows`` and ``pending_work`` list what was removed and what the new sample still lacks.
    """
    sample_fingerprint = compute_fingerprint(seed, size)
    if book.warehouse.origin("rotation_baseline") != sample_fingerprint:
        _build_and_publish(book, exports, salt)
        baseline = exports.read("company_risk").selectExpr(
            "company_number",
            "is_enriched AS was_enriched",
            "risk_score AS old_score",
            "risk_tier AS old_tier",
        )
        book.replace({"rotation_baseline": baseline}, origin=sample_fingerprint)

    if book.warehouse.origin("purged_rows") != sample_fingerprint:
        ingest.draw_sample(book, seed, size)
        ingest.enrich_companies(book)
        _run_concurrently(book, ingest.store_histories, ingest.store_accounts_pdfs)
        purge.commit_purge(book, origin=sample_fingerprint)

    _build_and_publish(book, exports, salt)
    book.replace({"pending_work": pending.pending_work(book)})
    return (
        exports.read("company_risk")
        .join(book["rotation_baseline"], "company_number", "left")
        .join(
            book["sample_targets"].selectExpr("company_number", "true AS drawn"),
            "company_number",
            "left",
        )
        .selectExpr(
            "company_number",
            "drawn IS NOT NULL AS in_sample",
            "was_enriched",
            "is_enriched",
            "is_ai_extracted",
            "old_score",
            "risk_score AS new_score",
            "old_tier",
            "risk_tier AS new_tier",
        )
    )


def _build_and_publish(book: TableCatalog, exports: ExportStore, salt: str) -> None:
    _run_concurrently(book, _assess_officers, reading.extract_flags)
    _run_concurrently(book, build.build_risk_fact, build.build_star_schema)
    publish.export_reports(book, exports, salt)


def _assess_officers(book: TableCatalog) -> None:
    build.build_silver(book)
    build.build_network_risk(book)


def _run_concurrently(
    book: TableCatalog, *jobs: Callable[[TableCatalog], None]
) -> None:
    run_concurrently(book.spark, [partial(job, book) for job in jobs])
