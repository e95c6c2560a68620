"""Jobs that export the report tables and build the dashboard tables from the exported files."""

from functools import partial

from pyspark.sql import DataFrame

from firmwatch.operators import masking, quality, reports
from firmwatch.plans.book import TableCatalog, score_companies
from firmwatch.session import checkpoint, run_concurrently
from firmwatch.sources.exports import ExportStore

# Maps each dashboard table to its query and the export that the query reads.
DASHBOARD_TABLES = {
    "portfolio_kpis": (reports.portfolio_kpis, "company_risk"),
    "tier_distribution": (reports.compute_tier_distribution, "company_risk"),
    "flag_volume": (reports.flag_volume, "flags_long"),
    "watchlist": (reports.build_watchlist, "company_risk"),
    "director_summary": (reports.director_summary, "director_risk"),
    "director_insolvency_ranking": (
        reports.rank_directors_by_insolvency,
        "director_risk",
    ),
}


class UnsafeExportError(ValueError):
    """Raised when the director export contains identifiers that are not well-formed aliases."""


def build_company_report(book: TableCatalog) -> DataFrame:
    """Return the wide report table, with one row per company."""
    if book.is_computed("fact_risk_flag"):
        return reports.company_risk(
            book["fact_risk_flag"], book["dim_company"], book["dim_sic"]
        )
    return reports.build_wide_report(_score_with_report_columns(book), book["dim_sic"])


def export_reports(book: TableCatalog, exports: ExportStore, salt: str) -> str:
    """Publish the company, flag and masked director tables as one release, and return its folder."""
    book.pin("director_network_risk")
    masked_directors = masking.mask_directors(book["director_network_risk"], salt)
    if not masking.find_malformed_aliases(masked_directors).isEmpty():
        raise UnsafeExportError(
            "some directors are not well-formed aliases; nothing was published"
        )
    if book.is_computed("fact_risk_flag"):
        scores = book["fact_risk_flag"]
        company_report = build_company_report(book)
    else:
        scores = checkpoint(_score_with_report_columns(book))
        company_report = reports.build_wide_report(scores, book["dim_sic"])
    return exports.publish(
        {
            "company_risk": company_report,
            "flags_long": reports.unpivot_flags(scores),
            "director_risk": masked_directors,
        }
    )


def refresh_dashboard(book: TableCatalog, exports: ExportStore) -> None:
    """Overwrite the dashboard tables, computing them only from the exported files."""
    queries = [
        partial(query, exports.read(source))
        for query, source in DASHBOARD_TABLES.values()
    ]
    book.replace(
        dict(zip(DASHBOARD_TABLES, run_concurrently(book.spark, queries), strict=True))
    )


def reconcile(book: TableCatalog, exports: ExportStore) -> DataFrame:
    """Compare control counts between the warehouse and the exported files."""
    return quality.reconcile_exports(
        book["fact_risk_flag"],
        book["director_network_risk"],
        exports.read("company_risk"),
        exports.read("director_risk"),
    )


def _score_with_report_columns(book: TableCatalog) -> DataFrame:
    """Return scores and report columns from one join. ``companies`` is pinned because the sector lookup rereads it."""
    book.pin("companies", "human_posts")
    return score_companies(book, reports.REPORTED_SIGNALS)
