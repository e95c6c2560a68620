"""Officer appointment filters and board turnover metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal, explode_rows
from firmwatch.policy import LOOKBACK_DAYS, TURNOVER_THRESHOLD, get_lookback_start

# SQL predicates on flattened officer rows, each stricter than the last. Unknown roles do not count as human.
IS_HUMAN = "NOT is_corporate"
IS_IDENTIFIED_HUMAN = f"{IS_HUMAN} AND officer_id IS NOT NULL"
IS_SERVING_HUMAN = f"{IS_IDENTIFIED_HUMAN} AND is_active_officer"

# Officer columns required by the turnover and network rules.
APPOINTMENT_COLUMNS = (
    "company_number",
    "officer_id",
    "is_corporate",
    "is_active_officer",
    "appointed_effective",
    "resigned_on",
)


def get_human_appointments(officers: DataFrame) -> DataFrame:
    """Filter to human officers and select the columns required by the turnover and network rules."""
    return officers.filter(IS_HUMAN).select(*APPOINTMENT_COLUMNS)


def get_serving_appointments(officers: DataFrame) -> DataFrame:
    """Return distinct company/officer pairs for currently serving human officers with an ID, including secretaries."""
    return (
        officers.filter(f"{IS_SERVING_HUMAN} AND company_number IS NOT NULL")
        .select("company_number", "officer_id")
        .distinct()
    )


def get_known_appointments(officers: DataFrame, links: DataFrame) -> DataFrame:
    """Union current and past human officer/company pairs from officer lists and histories, without deduplicating."""
    listed_appointments = officers.filter(IS_HUMAN).select(
        "officer_id", "company_number"
    )
    return (
        links.selectExpr("officer_id", "linked_company_number AS company_number")
        .unionByName(listed_appointments)
        .dropna()
    )


def compute_officer_turnover(
    officers: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each company's human appointments that started or ended recently, and the distinct officers involved."""
    is_recent = f"greatest(appointed_effective, resigned_on) >= {sql_literal(get_lookback_start(as_of, lookback_days))}"
    return (
        officers.filter(IS_HUMAN)
        .selectExpr("company_number", "officer_id", f"{is_recent} AS recent")
        .groupBy("company_number")
        .agg(
            F.expr("count_if(recent) AS recent_officer_changes"),
            F.expr("count(DISTINCT if(recent, officer_id, NULL)) AS recent_officers"),
        )
    )


def backtest_turnover_flag(
    officers: DataFrame,
    as_of: date,
    months: int = 24,
    threshold: int = TURNOVER_THRESHOLD,
) -> DataFrame:
    """Return the companies the turnover rule would have flagged at each of the last ``months`` month ends up to ``as_of``.

    All month ends are counted in one aggregation, so each appointment is shuffled once rather than once per month.
    """
    month_ends = _get_month_ends(as_of, months + 1)

    def count_changes_expr(month_end: date) -> str:
        in_window = f"BETWEEN {sql_literal(get_lookback_start(month_end))} AND {sql_literal(month_end)}"
        return f"count_if(appointed_effective {in_window} OR resigned_on {in_window})"

    monthly_rows = (
        {
            "as_of": sql_literal(month_end),
            "officer_changes": f"counts[{index}]",
            "before": f"counts[{index - 1}]",
        }
        for index, month_end in enumerate(month_ends[1:], start=1)
    )
    return (
        officers.filter(IS_HUMAN)
        # Pass both dates through a generator so they are evaluated once rather than once per count.
        .selectExpr(
            "company_number", "inline(array(struct(appointed_effective, resigned_on)))"
        )
        .filter(
            f"greatest(appointed_effective, resigned_on) >= {sql_literal(get_lookback_start(month_ends[0]))}"
        )
        .groupBy("company_number")
        .agg(
            F.expr(f"array({', '.join(map(count_changes_expr, month_ends))}) AS counts")
        )
        .selectExpr("company_number", explode_rows(monthly_rows))
        .filter(f"officer_changes >= {threshold}")
        .selectExpr(
            "company_number",
            "as_of",
            "officer_changes",
            f"before < {threshold} AS newly_flagged",
        )
    )


def _get_month_ends(as_of: date, count: int) -> list[date]:
    """Return the last ``count`` month ends on or before ``as_of``, oldest first."""
    month_ends = [as_of + timedelta(days=1)]
    for _ in range(count):
        month_ends.insert(0, month_ends[0].replace(day=1) - timedelta(days=1))
    return month_ends[:-1]
