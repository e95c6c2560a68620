"""Detect company status changes in newly landed profile responses."""

from pyspark.sql import DataFrame

from firmwatch.functions.payloads import parse_object
from firmwatch.functions.sql import evaluate_once, is_in
from firmwatch.operators.ranking import with_position
from firmwatch.operators.responses import RECENCY_ORDER
from firmwatch.operators.skew import salted_join
from firmwatch.policy import INSOLVENT_STATUSES, STRIKE_OFF_STATUS

OBSERVATION_COLUMNS = ["response_id", "company_number", "fetched_at", "new_status"]


def get_stored_statuses(enrichment: DataFrame) -> DataFrame:
    """Return each company's stored status and the time it was fetched."""
    return enrichment.selectExpr(
        "company_number",
        "fetched_at AS stored_at",
        f"{_status_expr('profile')} AS stored_status",
    )


def extract_status_observations(responses: DataFrame) -> DataFrame:
    """Extract the company status from each successful, parseable profile response."""
    return (
        responses.filter("endpoint = 'profile' AND status = 200")
        .selectExpr(
            "*",
            "request_key AS company_number",
            f"{evaluate_once(_status_expr('body'))} AS new_status",
        )
        .filter("new_status IS NOT NULL")
        .select(OBSERVATION_COLUMNS)
    )


def with_previous_status(
    observations: DataFrame, stored_statuses: DataFrame
) -> DataFrame:
    """Keep the observations newer than their company's stored record and add the previous status as ``old_status``.

    The previous row is found by a self-join on global position. A window partitioned by company would send
    all rows of a frequently polled company to one task.
    """
    new_observations = salted_join(
        observations.distinct(),
        stored_statuses,
        "company_number",
        spread_by="response_id",
        how="left",
    ).filter("stored_at IS NULL OR fetched_at > stored_at")
    timeline = with_position(new_observations, ["company_number", *RECENCY_ORDER])
    lagged = timeline.selectExpr(
        "company_number", "position + 1 AS position", "new_status AS previous"
    )
    return timeline.join(lagged, ["company_number", "position"], "left").selectExpr(
        *OBSERVATION_COLUMNS, "coalesce(previous, stored_status) AS old_status"
    )


def detect_status_changes(observations: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_previous_status` to status changes, flagging changes to a distress status."""
    is_distress = is_in("new_status", [STRIKE_OFF_STATUS, *INSOLVENT_STATUSES])
    return observations.filter("old_status <> new_status").selectExpr(
        "response_id",
        "company_number",
        "fetched_at",
        "old_status",
        "new_status",
        f"{is_distress} AS is_distress",
    )


def _status_expr(profile_col: str) -> str:
    return f"{parse_object(profile_col, 'company_status STRING')}.company_status"
