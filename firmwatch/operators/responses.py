"""Classify the fetcher's logged API responses and assemble company payloads from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.payloads import is_json_object
from firmwatch.functions.sql import is_in
from firmwatch.operators.merge import deduplicate_by_max

COMPANY_ENDPOINTS = ("profile", "officers", "filing_history")
REQUEST_KEY_COLUMNS = ["request_key", "endpoint", "start_index"]
IS_COMPANY_REQUEST = (
    f"{is_in('endpoint', COMPANY_ENDPOINTS)} AND coalesce(start_index, 0) = 0"
)

# When a request has several responses, the latest by these columns takes precedence.
RECENCY_ORDER = ["fetched_at", "response_id"]


def outcome_expr(status: str, is_readable: str) -> str:
    """Return a SQL expression that classifies a response as ``ok``, ``absent``, ``retry`` or ``failed``."""
    return f"""CASE
        WHEN {status} = 200 AND {is_readable} THEN 'ok'
        WHEN {status} = 404 THEN 'absent'
        WHEN {status} = 429 THEN 'retry'
        ELSE 'failed'
    END"""


def filter_settled_responses(responses: DataFrame) -> DataFrame:
    """Keep the settled responses: a 200 with a JSON object body, or a 404."""
    return responses.filter(
        f"status = 404 OR (status = 200 AND {is_json_object('body')})"
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Classify each request by its latest response, and count its total and throttled responses."""
    response_log = responses.withColumn(
        "start_index", F.expr("coalesce(start_index, 0)")
    )
    latest_responses = deduplicate_by_max(
        response_log.select(*REQUEST_KEY_COLUMNS, *RECENCY_ORDER, "status", "body"),
        REQUEST_KEY_COLUMNS,
        RECENCY_ORDER,
    )
    # Count without the response bodies so that deduplication only shuffles keys.
    response_counts = (
        response_log.selectExpr(
            *REQUEST_KEY_COLUMNS, "response_id", "status = 429 AS throttled"
        )
        .distinct()
        .groupBy(REQUEST_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS responses"), F.expr("count_if(throttled) AS throttled")
        )
    )
    return (
        latest_responses.withColumn(
            "outcome", F.expr(outcome_expr("status", is_json_object("body")))
        )
        .join(response_counts, REQUEST_KEY_COLUMNS)
        .selectExpr(
            *REQUEST_KEY_COLUMNS,
            "outcome",
            "response_id",
            "status",
            "if(outcome = 'ok', body, NULL) AS body",
            "fetched_at",
            "responses",
            "throttled",
        )
    )


def get_latest_company_responses(responses: DataFrame) -> DataFrame:
    """Return one row per company with each company endpoint's latest response as a struct, or null if missing."""
    response_struct = f"struct({', '.join(RECENCY_ORDER)}, status, body)"
    return (
        responses.filter(IS_COMPANY_REQUEST)
        .groupBy(F.expr("request_key AS company_number"))
        .agg(
            *(
                F.expr(
                    f"max(if(endpoint = '{endpoint}', {response_struct}, NULL)) AS {endpoint}"
                )
                for endpoint in COMPANY_ENDPOINTS
            )
        )
    )


def build_enrichment_candidates(latest_responses: DataFrame) -> DataFrame:
    """Build enrichment rows from :func:`get_latest_company_responses`, setting ``problem`` on invalid rows.

    A 404 response is stored as the JSON text ``null``.
    """
    payload_exprs = (
        f"if({endpoint}.status = 404, 'null', {endpoint}.body) AS {endpoint}"
        for endpoint in COMPANY_ENDPOINTS
    )
    fetched_at_columns = ", ".join(
        f"{endpoint}.fetched_at" for endpoint in COMPANY_ENDPOINTS
    )
    problem_exprs = ", ".join(f"""CASE
            WHEN {endpoint} IS NULL THEN '{endpoint}: not_landed'
            WHEN {endpoint}.status = 404 OR ({endpoint}.status = 200 AND {is_json_object(f'{endpoint}.body')}) THEN NULL
            ELSE if({endpoint}.status = 429, '{endpoint}: retry', '{endpoint}: failed')
        END""" for endpoint in COMPANY_ENDPOINTS)
    return latest_responses.selectExpr(
        "company_number",
        *payload_exprs,
        f"greatest({fetched_at_columns}) AS fetched_at",
        f"coalesce({problem_exprs}) AS problem",
    )


def diagnose_skipped_companies(
    skipped_companies: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the reason each skipped company could not be stored, without re-reading response bodies.

    If all three requests have a 200 or 404 status, one of the bodies must have been malformed.
    """
    statuses = get_latest_company_responses(responses.withColumn("body", F.lit("{}")))
    return build_enrichment_candidates(
        skipped_companies.join(statuses, "company_number", "left")
    ).selectExpr("company_number", "coalesce(problem, 'unreadable_payload') AS problem")


def filter_valid_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidate rows with a null ``problem`` and drop that column."""
    return candidates.filter("problem IS NULL").drop("problem")


def assemble_enrichment(responses: DataFrame) -> DataFrame:
    """Build one enrichment row per company whose three requests are all settled. Partial rows are excluded."""
    return filter_valid_candidates(
        build_enrichment_candidates(get_latest_company_responses(responses))
    )


def filter_newer_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``updates`` whose company is missing from ``existing`` or has a strictly earlier fetch time there."""
    stored_times = existing.selectExpr("company_number", "fetched_at AS stored_at")
    newer_updates = updates.join(stored_times, "company_number", "left").filter(
        "stored_at IS NULL OR fetched_at > stored_at"
    )
    return newer_updates.drop("stored_at")
