"""Compute risk flags, the additive risk score and the evidence for each raised flag."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmwatch.functions.sql import assign_band, sql_literal, explode_rows
from firmwatch.policy import RULES, TIERS, Rule, get_lookback_start

# Signal columns included in the risk fact alongside the flags.
BASE_COLUMNS = (
    "company_number",
    "company_name",
    "company_status",
    "sic_code",
    "is_enriched",
    "is_ai_extracted",
)

# Live profile columns needed to evaluate the standard rules.
PROFILE_SIGNALS = (
    "company_number",
    "live_status",
    "company_type",
    "accounts_overdue",
    "conf_stmt_overdue",
    "has_insolvency_history",
    "has_been_liquidated",
    "date_of_creation",
)


def build_risk_signals(
    companies: DataFrame,
    live_profiles: DataFrame,
    turnover: DataFrame,
    network: DataFrame,
    extractions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Join all rule inputs into one row per company in the register.

    The result has the columns of all five inputs, plus ``is_enriched``, ``is_ai_extracted`` and ``lookback_start``.
    Live profile columns that also exist in the register are prefixed with ``live_``. All four joins use the same join
    key, so the register is shuffled once. There are no broadcast hints because any input can grow to register size.
    """
    overlapping_columns = set(live_profiles.columns) & set(companies.columns) - {
        "company_number"
    }
    profiles = live_profiles.selectExpr(
        *(
            f"{name} AS live_{name}" if name in overlapping_columns else name
            for name in live_profiles.columns
        ),
        "true AS profiled",
    )
    return (
        companies.join(profiles, "company_number", "left")
        .join(turnover, "company_number", "left")
        .join(network, "company_number", "left")
        .join(
            extractions.selectExpr("*", "true AS extracted"), "company_number", "left"
        )
        .selectExpr(
            "* EXCEPT (profiled, extracted)",
            "profiled IS NOT NULL AS is_enriched",
            "extracted IS NOT NULL AS is_ai_extracted",
            f"{sql_literal(get_lookback_start(as_of))} AS lookback_start",
        )
    )


def compute_risk_flags(
    signals: DataFrame,
    rules: Sequence[Rule] = RULES,
    kept: Collection[str] = BASE_COLUMNS,
) -> DataFrame:
    """Return the ``kept`` columns and one boolean flag per rule for each company. Null conditions count as false."""
    return signals.selectExpr(
        *kept, *(f"{_flag_expr(rule)} AS {rule.name}" for rule in rules)
    )


def risk_score(flags: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``risk_score``, the summed weights of the raised flags, and its ``risk_tier``."""
    score_expr = " + ".join(f"if({rule.name}, {rule.weight}, 0)" for rule in rules)
    return flags.selectExpr("*", f"{score_expr} AS risk_score").selectExpr(
        "*", f"{assign_band('risk_score', TIERS)} AS risk_tier"
    )


def build_evidence_trail(
    signals: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per company and raised flag, with the flag's weight, data source and supporting evidence."""
    evidence_rows = (
        {
            "fired": _flag_expr(rule),
            "flag": sql_literal(rule.name),
            "weight": sql_literal(rule.weight),
            "source": rule.source,
            "evidence": f"if({rule.fires}, CAST({rule.evidence} AS STRING), NULL)",
        }
        for rule in rules
    )
    return (
        signals.selectExpr("company_number", explode_rows(evidence_rows))
        .filter("fired")
        .drop("fired")
    )


def _flag_expr(rule: Rule) -> str:
    return f"coalesce({rule.fires}, false)"
