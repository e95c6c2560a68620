"""Streaming jobs that update company enrichment payloads and the risk scores derived from them.

The streams are stateless. The latest settled response to each request is stored in the
``company_responses`` table, from which each micro-batch reads only the affected companies.

Both jobs write to the enrichment table, so run only one of them per warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmwatch.operators import flatten, network, officers, responses, scoring
from firmwatch.operators.merge import deduplicate_by_max, drop_stale_updates
from firmwatch.operators.skew import filter_by_keys
from firmwatch.plans.book import TableCatalog
from firmwatch.session import checkpoint
from firmwatch.sources.catalog import PRIMARY_KEYS
from firmwatch.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

_RESPONSES_TABLE = "company_responses"

# Maps each baseline snapshot used for rescoring to its source table.
_BASELINE_SOURCES = {
    "company_baseline": "companies",
    "director_baseline": "director_network_risk",
    "extraction_baseline": "extracted_flags",
}


def maintain_enrichment(
    book: TableCatalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each company once all three of its payloads have arrived, and again whenever one is refreshed."""
    _snapshot_fetch_times(book)

    def process_batch(batch: DataFrame) -> None:
        book.upsert(
            "company_enrichment",
            _store_and_assemble_enrichment(book, batch, _get_affected_companies(batch)),
        )

    return start(
        book,
        "enrichment",
        _read_company_requests(book, pace),
        process_batch,
        pace,
        stage_batches=False,
    )


def maintain_scores(
    book: TableCatalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update the enrichment table and upsert new scores for the affected companies into ``rescored_companies``.

    The register, officer classifications, extracted flags and as-of date are snapshotted when the job first
    starts, so a score changes only because of a new payload, never because of a restart.
    """
    _snapshot_fetch_times(book)
    _snapshot_scoring_baselines(book)
    baseline_row = book["score_baseline"].select("as_of").first()
    as_of = baseline_row.as_of if baseline_row else book.as_of

    def process_batch(batch: DataFrame) -> None:
        affected_companies = _get_affected_companies(batch)
        book.upsert(
            "company_enrichment",
            _store_and_assemble_enrichment(book, batch, affected_companies),
        )
        enrichment, companies, extracted_flags, old_scores = (
            filter_by_keys(book[name], affected_companies)
            for name in (
                "company_enrichment",
                "company_baseline",
                "extraction_baseline",
                "score_baseline",
            )
        )
        appointments = checkpoint(
            officers.get_human_appointments(
                flatten.flatten_officers(enrichment, officers.APPOINTMENT_COLUMNS)
            )
        )
        directors = filter_by_keys(
            book["director_baseline"], appointments.select("officer_id").distinct()
        )
        signals = scoring.build_risk_signals(
            companies,
            flatten.flatten_profiles(enrichment, scoring.PROFILE_SIGNALS),
            officers.compute_officer_turnover(appointments, as_of),
            network.company_network_flag(appointments, directors),
            extracted_flags,
            as_of,
        )
        scores = scoring.risk_score(scoring.compute_risk_flags(signals)).join(
            old_scores, "company_number"
        )
        columns = (
            "company_number",
            "old_score",
            "risk_score AS new_score",
            "old_tier",
            "risk_tier AS new_tier",
        )
        book.upsert("rescored_companies", scores.selectExpr(*columns))

    return start(
        book,
        "scores",
        _read_company_requests(book, pace),
        process_batch,
        pace,
        stage_batches=False,
    )


def get_changed_scores(book: TableCatalog) -> DataFrame:
    """Return the rescored companies whose score differs from their baseline score."""
    changed_scores = book["rescored_companies"].filter("old_score <> new_score")
    return changed_scores.selectExpr(
        "*", "new_tier = 'High' AND old_tier <> 'High' AS entered_high"
    )


def _read_company_requests(book: TableCatalog, pace: TriggerConfig) -> DataFrame:
    return book.landing.stream("api_responses", pace.files_per_batch).filter(
        responses.IS_COMPANY_REQUEST
    )


def _get_affected_companies(batch: DataFrame) -> DataFrame:
    return checkpoint(batch.selectExpr("request_key AS company_number").distinct())


def _store_and_assemble_enrichment(
    book: TableCatalog, batch: DataFrame, affected_companies: DataFrame
) -> DataFrame:
    """Upsert a micro-batch's settled responses, and return the new enrichment rows for the affected companies."""
    primary_key = list(PRIMARY_KEYS[_RESPONSES_TABLE])
    request_keys = affected_companies.toDF("request_key")
    settled_responses = responses.filter_settled_responses(batch).select(
        book[_RESPONSES_TABLE].columns
    )
    latest_responses = deduplicate_by_max(
        settled_responses, primary_key, responses.RECENCY_ORDER
    )
    book.upsert(
        _RESPONSES_TABLE,
        drop_stale_updates(
            latest_responses,
            filter_by_keys(book[_RESPONSES_TABLE], request_keys),
            primary_key,
            responses.RECENCY_ORDER,
        ),
    )

    complete_responses = responses.get_latest_company_responses(
        filter_by_keys(book[_RESPONSES_TABLE], request_keys)
    ).dropna()
    baseline = filter_by_keys(book["enrichment_baseline"], affected_companies)
    return responses.filter_newer_updates(
        responses.build_enrichment_candidates(complete_responses).drop("problem"),
        baseline,
    )


def _snapshot_fetch_times(book: TableCatalog) -> None:
    """Snapshot each company's fetch time before the stream first starts.

    Updates are compared with this snapshot rather than the live table, because a late-arriving payload can
    change a company's row without changing its latest fetch time.
    """
    book.freeze(
        {
            "enrichment_baseline": lambda: book["company_enrichment"].select(
                "company_number", "fetched_at"
            )
        }
    )


def _snapshot_scoring_baselines(book: TableCatalog) -> None:
    def build_score_baseline() -> DataFrame:
        book.pin(*_BASELINE_SOURCES.values(), "scoring_profiles", "human_posts")
        risk_facts = book["fact_risk_flag"].withColumn("as_of", F.lit(book.as_of))
        return risk_facts.selectExpr(
            "company_number",
            "risk_score AS old_score",
            "risk_tier AS old_tier",
            "as_of",
        )

    baseline_builders = {
        baseline: lambda source=source: book[source]
        for baseline, source in _BASELINE_SOURCES.items()
    }
    book.freeze({"score_baseline": build_score_baseline, **baseline_builders})
