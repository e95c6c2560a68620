"""Score officers by their links to insolvent companies and propagate that risk to the companies they serve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import assign_band, sql_literal, is_in
from firmwatch.operators.officers import get_serving_appointments
from firmwatch.operators.skew import salted_join
from firmwatch.policy import (
    DISSOLVED_STATUS,
    HIGH_RISK_CLASS,
    INSOLVENT_STATUSES,
    MEDIUM_RISK_CLASS,
    NETWORK_HIGH_THRESHOLD,
    NETWORK_MEDIUM_THRESHOLD,
    NO_RISK_CLASS,
)
from firmwatch.session import checkpoint

# SQL predicates on flattened appointment links.
IS_LINK_INSOLVENT = is_in("linked_company_status", INSOLVENT_STATUSES)
IS_LINK_DISSOLVED = f"linked_company_status = {sql_literal(DISSOLVED_STATUS)}"

# Link columns required by the network rule and graph traversals.
LINK_COLUMNS = (
    "officer_id",
    "officer_name",
    "linked_company_number",
    "linked_company_status",
)

# Standard deviations above the expected insolvency count at which an officer is considered an outlier.
Z_SCORE_THRESHOLD = 2


def aggregate_officer_portfolios(links: DataFrame) -> DataFrame:
    """Count each officer's distinct linked companies: total, insolvent, dissolved, and adverse (either).

    Pre-aggregating to one row per officer and company distributes long histories across tasks and avoids
    the row expansion of multiple distinct counts. All links for an officer have the same officer name.
    """
    return (
        links.filter("officer_id IS NOT NULL")
        .groupBy("officer_id", "officer_name", "linked_company_number")
        .agg(
            F.expr(f"bool_or({IS_LINK_INSOLVENT}) AS insolvent"),
            F.expr(f"bool_or({IS_LINK_DISSOLVED}) AS dissolved"),
        )
        .groupBy("officer_id", "officer_name")
        .agg(
            F.expr("count(linked_company_number) AS total_companies"),
            F.expr(
                "count(linked_company_number) FILTER (WHERE insolvent) AS insolvent_companies"
            ),
            F.expr(
                "count(linked_company_number) FILTER (WHERE dissolved) AS dissolved_companies"
            ),
            F.expr(
                "count(linked_company_number) FILTER (WHERE insolvent OR dissolved) AS adverse_companies"
            ),
        )
    )


def director_network_risk(
    links: DataFrame,
    high_threshold: int = NETWORK_HIGH_THRESHOLD,
    medium_threshold: int = NETWORK_MEDIUM_THRESHOLD,
) -> DataFrame:
    """Return each officer's company counts and a risk classification based on the number of insolvent companies."""
    classification_expr = assign_band(
        "insolvent_companies",
        [
            (HIGH_RISK_CLASS, high_threshold),
            (MEDIUM_RISK_CLASS, medium_threshold),
            (NO_RISK_CLASS, 0),
        ],
    )
    return (
        aggregate_officer_portfolios(links)
        .drop("adverse_companies")
        .withColumn("classification", F.expr(classification_expr))
    )


def join_serving_officers(
    officers: DataFrame, officer_attributes: DataFrame
) -> DataFrame:
    """Join each company to its serving officers' ``officer_attributes``. Salted to handle skew from nominee officers."""
    return salted_join(
        get_serving_appointments(officers),
        officer_attributes,
        "officer_id",
        spread_by="company_number",
    )


def company_network_flag(officers: DataFrame, directors: DataFrame) -> DataFrame:
    """Return the highest risk level (3, 2 or 0), insolvency count and riskiest officer per company.

    Only companies with an assessed serving officer are included.
    """
    return _aggregate_max_officer_risk(get_serving_appointments(officers), directors)


def find_unflagged_exposure(
    appointments: DataFrame,
    directors: DataFrame,
    companies: DataFrame,
    network_flags: DataFrame,
) -> DataFrame:
    """Find register companies whose risk level from officers' appointment histories exceeds their network flag.

    The flag only uses stored officer lists, so it misses unenriched companies and truncated lists.
    ``appointments`` come from :func:`firmwatch.operators.flatten.flatten_history_appointments` and are
    filtered by the same rules as officer list rows.
    """
    flagged_levels = network_flags.selectExpr(
        "company_number", "network_risk_level AS flagged_level"
    )
    return (
        _aggregate_max_officer_risk(
            checkpoint(get_serving_appointments(appointments)),
            directors.filter(f"classification <> '{NO_RISK_CLASS}'"),
        )
        .join(companies, "company_number", "left_semi")
        .join(flagged_levels, "company_number", "left")
        .filter("network_risk_level > coalesce(flagged_level, 0)")
    )


def compute_volume_adjusted_risk(directors: DataFrame) -> DataFrame:
    """Compare each officer's insolvency count with the expected count for a portfolio of that size.

    ``volume_only`` marks officers who are classified as a risk only because they hold many appointments.
    """
    portfolios = checkpoint(
        directors.filter("total_companies > 0").select(
            "officer_id", "total_companies", "insolvent_companies", "classification"
        )
    )
    base_rate = portfolios.selectExpr(
        "sum(insolvent_companies) / sum(total_companies)"
    ).scalar()
    return portfolios.withColumn("rate", base_rate).selectExpr(
        *portfolios.columns,
        "rate * total_companies AS expected_insolvent",
        "try_divide(insolvent_companies - expected_insolvent, sqrt(expected_insolvent * (1 - rate))) AS z_score",
        f"classification <> '{NO_RISK_CLASS}' AND coalesce(z_score < {Z_SCORE_THRESHOLD}, false) AS volume_only",
    )


def _aggregate_max_officer_risk(
    appointments: DataFrame, directors: DataFrame
) -> DataFrame:
    risk_levels = directors.selectExpr(
        "officer_id",
        "insolvent_companies",
        f"CASE classification WHEN '{HIGH_RISK_CLASS}' THEN 3 WHEN '{MEDIUM_RISK_CLASS}' THEN 2 ELSE 0 END AS level",
    )
    return (
        salted_join(appointments, risk_levels, "officer_id", spread_by="company_number")
        .groupBy("company_number")
        .agg(
            F.expr("max(level) AS network_risk_level"),
            F.expr("max(insolvent_companies) AS worst_director_insolvencies"),
            F.expr(
                "min_by(officer_id, struct(-insolvent_companies, officer_id)) AS worst_officer_id"
            ),
        )
    )
