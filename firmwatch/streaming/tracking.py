"""Streaming jobs that depend on row order within a key: history pagination and status changes.

A late-arriving row can change every later result, and the log can be heavily skewed towards one key. These jobs
therefore store narrow rows in a table instead of in per-key state. The table is sorted by key, so a micro-batch reads
little more than the affected keys, and recomputes them with the batch operators, which spread hot keys across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmwatch.operators import histories, statuses
from firmwatch.operators.skew import filter_by_keys
from firmwatch.plans.book import TableCatalog
from firmwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, start


def track_history_progress(
    book: TableCatalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``history_progress``: how much of each officer's history has been fetched, and the next page offset."""

    def process_batch(batch: DataFrame) -> None:
        progress = histories.history_progress(
            _union_existing_rows(book, "history_pages", batch, "officer_id")
        )
        book.write(
            append={"history_pages": batch}, upsert={"history_progress": progress}
        )

    headers = histories.parse_page_headers(
        book.landing.stream("api_responses", pace.files_per_batch)
    )
    return start(
        book,
        "history_progress",
        headers.filter("outcome = 'ok'").drop("outcome"),
        process_batch,
        pace,
    )


def track_status_changes(
    book: TableCatalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``status_observations``: the status in each newly fetched profile, paired with the previous status."""
    book.freeze(
        {
            "status_baseline": lambda: statuses.get_stored_statuses(
                book["company_enrichment"]
            )
        }
    )

    def process_batch(batch: DataFrame) -> None:
        combined_observations = _union_existing_rows(
            book, "status_observations", batch, "company_number"
        )
        baseline = filter_by_keys(
            book["status_baseline"], batch.select("company_number").distinct()
        )
        book.upsert(
            "status_observations",
            statuses.with_previous_status(combined_observations, baseline),
        )

    observations = statuses.extract_status_observations(
        book.landing.stream("api_responses", pace.files_per_batch)
    )
    return start(book, "status_changes", observations, process_batch, pace)


def get_current_alerts(book: TableCatalog) -> DataFrame:
    """Return the status changes detected so far. A late-arriving profile may still correct or retract one."""
    return statuses.detect_status_changes(book["status_observations"])


def _union_existing_rows(
    book: TableCatalog, table_name: str, batch: DataFrame, key: str
) -> DataFrame:
    """Union the micro-batch with the rows already stored in ``table_name`` for the same keys."""
    affected_keys = batch.select(key).distinct()
    existing_rows = filter_by_keys(
        book[table_name].select(batch.columns), affected_keys, spread_by="response_id"
    )
    return existing_rows.unionByName(batch)
