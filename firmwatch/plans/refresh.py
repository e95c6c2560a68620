"""End-to-end monthly refresh, from the new download and the landed responses to the exports."""

from functools import partial

from pyspark.sql import DataFrame

from firmwatch.operators.merge import union_all
from firmwatch.operators.reports import build_watchlist
from firmwatch.plans import build, ingest, pending, publish, reading
from firmwatch.plans.book import TableCatalog
from firmwatch.session import run_concurrently
from firmwatch.sources.exports import ExportStore

# Maps each report that a refresh writes to the column that holds the cause of each row.
_CAUSE_COLUMNS = {
    "rejected_lines": "reason",
    "skipped_companies": "problem",
    "history_problems": "problem",
    "refused_pdfs": "problem",
    "rejected_replies": "outcome",
    "pending_work": "kind",
}


def refresh_warehouse(
    book: TableCatalog, exports: ExportStore, salt: str, download: str | None = None
) -> DataFrame:
    """Run every job in dependency order and return the new watchlist.

    The officers and accounts of newly enriched companies are picked up in the same run. Every job either
    overwrites its tables or adds only missing rows, so an interrupted run can safely be restarted.
    """
    ingest.load_register(book, download)
    ingest.enrich_companies(book)
    for independent_jobs in (
        (_assess_officers, _run_accounts_extraction),
        (build.build_risk_fact, build.build_star_schema, _write_pending_work),
    ):
        run_concurrently(book.spark, [partial(job, book) for job in independent_jobs])
    publish.export_reports(book, exports, salt)
    return build_watchlist(
        publish.build_company_report(book),
        extra_columns=["is_enriched", "is_ai_extracted"],
    )


def summarize_run(book: TableCatalog) -> DataFrame:
    """Count the records that the last refresh rejected, skipped or left pending, by report and cause."""
    causes = union_all(
        book[report].selectExpr(f"'{report}' AS report", f"{column} AS cause")
        for report, column in _CAUSE_COLUMNS.items()
    )
    return causes.groupBy("report", "cause").count().orderBy("report", "cause")


def _assess_officers(book: TableCatalog) -> None:
    build.build_silver(book)
    ingest.store_histories(book)
    build.build_network_risk(book)


def _run_accounts_extraction(book: TableCatalog) -> None:
    ingest.store_accounts_pdfs(book)
    reading.extract_flags(book)


def _write_pending_work(book: TableCatalog) -> None:
    book.replace({"pending_work": pending.pending_work(book)})
