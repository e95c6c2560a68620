"""Job that deletes the stored data of companies that are no longer in the sample."""

from pyspark.sql import DataFrame

from firmwatch.operators import worklists
from firmwatch.operators.merge import union_all
from firmwatch.operators.skew import salted_join
from firmwatch.plans.book import TableCatalog, load_flattened_table
from firmwatch.session import checkpoint_all

_COMPANY_TABLES = (
    "company_enrichment",
    "accounts_documents",
    "accounts_pdfs",
    "extracted_flags",
)
_HISTORY_TABLE = "officer_appointments"


def purge_stale_rows(book: TableCatalog) -> None:
    """Rewrite the five enriched tables without the companies and officers that are no longer in the sample.

    All filters are evaluated against the pre-purge tables, and the ``purged_rows`` report lists the deleted keys.
    """
    commit_purge(book)


def commit_purge(book: TableCatalog, origin: str | None = None) -> None:
    """Purge in a single commit, recording ``origin`` so that a multi-step job can detect that the purge has run."""
    sample = book["sample_targets"]
    appointments = load_flattened_table(book, "officers", worklists.OFFICER_COLUMNS)
    company_keys, officer_keys = checkpoint_all(
        worklists.get_sample_keys(sample),
        worklists.get_sampled_officers(appointments, sample).select("officer_id"),
    )
    retained = {
        name: book[name].join(company_keys, "company_number", "left_semi")
        for name in _COMPANY_TABLES
    }
    retained[_HISTORY_TABLE] = salted_join(
        book[_HISTORY_TABLE],
        officer_keys,
        "officer_id",
        spread_by="start_index",
        how="left_semi",
    )

    def find_stale_keys(name: str, valid_keys: DataFrame) -> DataFrame:
        stale_keys = (
            book[name]
            .select(valid_keys.columns)
            .distinct()
            .join(valid_keys, valid_keys.columns, "left_anti")
        )
        return stale_keys.toDF("row_key").selectExpr(
            f"'{name}' AS table_name", "row_key"
        )

    purged = union_all(
        [
            *(find_stale_keys(name, company_keys) for name in _COMPANY_TABLES),
            find_stale_keys(_HISTORY_TABLE, officer_keys),
        ]
    )
    digests = book["pdf_digests"].join(company_keys, "company_number", "left_semi")
    book.replace({"purged_rows": purged, **retained}, origin=origin)
    book.replace({"pdf_digests": digests})
