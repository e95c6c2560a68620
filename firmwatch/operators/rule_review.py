"""Diagnostics for the scoring rules: influence on risk tiers, overlap between flags, and false negatives."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import (
    array_literal,
    assign_band,
    sql_literal,
    is_in,
    explode_rows,
)
from firmwatch.operators.shares import count_companies
from firmwatch.policy import (
    FAILED_REGISTER_STATUSES,
    INSOLVENT_STATUSES,
    RULES_BY_NAME,
    RULES,
    STRIKE_OFF_REGISTER_STATUS,
    TIERS,
    Rule,
)

# Maps each rule to an expression it doesn't check and the values that indicate its flag should be raised.
BLIND_SPOT_INDICATORS = {
    "f_strike_off": (
        "coalesce(live_status, company_status)",
        [STRIKE_OFF_REGISTER_STATUS],
    ),
    "f_insolvency_history": (
        "coalesce(live_status, company_status)",
        [*INSOLVENT_STATUSES, *FAILED_REGISTER_STATUSES],
    ),
    "f_dormant": ("last_accounts_type", ["dormant"]),
}


def compute_flag_influence(
    risk_fact: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each raised flag, count its companies, those with no other flag, and those that would drop a tier without it."""
    flag_rows_expr = explode_rows(
        {
            "fired": rule.name,
            "flag": sql_literal(rule.name),
            "weight": sql_literal(rule.weight),
        }
        for rule in rules
    )
    flag_impacts = (
        risk_fact.filter("risk_score > 0")
        .selectExpr("risk_score", "risk_tier", flag_rows_expr)
        .filter("fired")
        .withColumn(
            "drops", F.expr(f"{assign_band('risk_score - weight', TIERS)} <> risk_tier")
        )
    )
    return count_companies(
        flag_impacts,
        ["flag", "weight"],
        "count_if(risk_score = weight) AS only_flag",
        "count_if(drops) AS would_drop_tier",
        "count_if(drops AND risk_tier = 'High') AS would_leave_high",
    )


def compute_flag_overlap(
    risk_fact: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute the company count and Jaccard index for each pair of co-occurring flags.

    Two flags with high overlap double-count the same risk. Companies are pre-aggregated by flag
    combination, so at most a few thousand rows are exploded into pairs.
    """
    flag_names = sorted(rule.name for rule in rules)
    index_pairs = ", ".join(
        f"({i}, {j})" for i, j in combinations(range(len(flag_names)), 2)
    )
    return (
        count_companies(risk_fact, flag_names)
        .selectExpr(
            "companies",
            f"array({', '.join(flag_names)}) AS up",
            f"inline(array({index_pairs})) AS (one, other)",
        )
        .groupBy(
            F.expr(f"{array_literal(flag_names)}[one] AS flag_a"),
            F.expr(f"{array_literal(flag_names)}[other] AS flag_b"),
        )
        .agg(
            F.expr("sum(if(up[one] AND up[other], companies, 0)) AS both_flags"),
            F.expr("sum(if(up[one] OR up[other], companies, 0)) AS either_flag"),
        )
        .filter("both_flags > 0")
        .selectExpr("*", "both_flags / either_flag AS overlap")
    )


def find_rule_blind_spots(signals: DataFrame) -> DataFrame:
    """Find companies whose status or accounts type indicates a flag's condition even though the flag is not raised."""
    indicator_rows_expr = explode_rows(
        {
            "missed": f"{is_in(indicator_expr, indicator_values)} AND ({RULES_BY_NAME[flag].fires}) IS NOT TRUE",
            "flag": sql_literal(flag),
            "evidence": indicator_expr,
        }
        for flag, (indicator_expr, indicator_values) in BLIND_SPOT_INDICATORS.items()
    )
    return (
        signals.selectExpr("company_number", indicator_rows_expr)
        .filter("missed")
        .drop("missed")
    )
