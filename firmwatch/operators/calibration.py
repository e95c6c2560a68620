"""Calibration reports for the officer network rule.

Three versions are compared on the same population. The naive rule (v1) counts every adverse company, dissolved or
insolvent. The ratio rule (v2) also requires those to be a large share of the portfolio. The final rule (v3)
counts insolvencies only. None of the reports include names.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal, rounded_ratio, explode_rows
from firmwatch.operators.merge import cross_join_totals, union_all
from firmwatch.operators.network import join_serving_officers
from firmwatch.operators.officers import IS_SERVING_HUMAN
from firmwatch.operators.ranking import rank_top_n
from firmwatch.policy import NETWORK_HIGH_THRESHOLD, NETWORK_MEDIUM_THRESHOLD

# Minimum adverse company count (v1 and v2) and minimum adverse share of the portfolio (v2).
NAIVE_THRESHOLD = 3
RATIO_THRESHOLD = 0.5

TOP_COUNT = 5


def calibration_profile(officers: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Filter portfolios to currently serving officers; stale histories from earlier samples would skew the rates."""
    return portfolios.drop("officer_name").join(
        _get_serving_officer_ids(officers), "officer_id"
    )


def calibration_sanity(
    officers: DataFrame, portfolios: DataFrame, profile: DataFrame
) -> DataFrame:
    """Return one row of population sizes. More stored histories than assessed officers means some are stale."""
    appointments = join_serving_officers(officers, profile.select("officer_id"))
    return cross_join_totals(
        *_count_base_sizes(officers, portfolios),
        profile.selectExpr("count(*) AS assessed_directors"),
        appointments.selectExpr(
            "count(DISTINCT company_number) AS assessable_companies"
        ),
    )


def naive_rule_rate(profile: DataFrame, threshold: int = NAIVE_THRESHOLD) -> DataFrame:
    """Return the number of officers flagged by the naive rule, the total assessed, and the percentage flagged."""
    return _compute_flag_rate(profile, _naive_rule_sql(threshold)).selectExpr(
        "*", f"{rounded_ratio('100 * flagged', 'base', 1)} AS pct"
    )


def ratio_rule_rate(
    profile: DataFrame, threshold: int = NAIVE_THRESHOLD, ratio: float = RATIO_THRESHOLD
) -> DataFrame:
    """Return the number of officers flagged by the ratio rule and the total assessed."""
    return _compute_flag_rate(profile, _ratio_rule_sql(threshold, ratio))


def insolvent_rule_rate(
    profile: DataFrame, threshold: int = NAIVE_THRESHOLD
) -> DataFrame:
    """Count officers flagged by the final definition at the naive threshold, to isolate the effect of each change."""
    return _compute_flag_rate(profile, _insolvent_rule_sql(threshold))


def final_rule_bands(
    profile: DataFrame,
    high: int = NETWORK_HIGH_THRESHOLD,
    medium: int = NETWORK_MEDIUM_THRESHOLD,
) -> DataFrame:
    """Count the officers in each risk band under the final rule."""
    return profile.selectExpr(
        f"count_if({_insolvent_rule_sql(high)}) AS high",
        f"count_if({_insolvent_rule_sql(medium)} AND NOT {_insolvent_rule_sql(high)}) AS medium",
        f"count_if({_insolvent_rule_sql(medium)}) AS total_flagged",
        "count(*) AS base",
    )


def company_rule_comparison(officers: DataFrame, profile: DataFrame) -> DataFrame:
    """Count assessable companies flagged by the naive and final rules, based on each one's highest-risk officer."""
    company_max_counts = (
        join_serving_officers(officers, profile)
        .groupBy("company_number")
        .agg(
            *(
                F.expr(f"max({column}) AS {column}")
                for column in ("adverse_companies", "insolvent_companies")
            )
        )
    )
    return company_max_counts.selectExpr(
        "count(*) AS assessable_companies",
        f"count_if({_naive_rule_sql(NAIVE_THRESHOLD)}) AS v1_flagged",
        *_final_rule_count_exprs(),
    )


def rule_comparison(
    officers: DataFrame, portfolios: DataFrame, profile: DataFrame
) -> DataFrame:
    """Return one row with the population sizes and the officer and company flag counts by rule version."""
    naive_count_sql = f"count_if({_naive_rule_sql(NAIVE_THRESHOLD)})"
    officer_counts = profile.selectExpr(
        "count(*) AS assessed_directors",
        f"{naive_count_sql} AS v1_flagged",
        f"{rounded_ratio(f'100 * {naive_count_sql}', 'count(*)', 1)} AS v1_pct",
        f"count_if({_ratio_rule_sql(NAIVE_THRESHOLD, RATIO_THRESHOLD)}) AS v2_flagged",
        f"count_if({_insolvent_rule_sql(NAIVE_THRESHOLD)}) AS insolvent_only_flagged",
        *_final_rule_count_exprs(),
    )
    company_counts = company_rule_comparison(officers, profile).toDF(
        "assessable_companies",
        "companies_v1",
        "companies_v3_high",
        "companies_v3_medium",
        "companies_v3",
    )
    return cross_join_totals(
        *_count_base_sizes(officers, portfolios), officer_counts, company_counts
    )


def top_linked_directors(profile: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the officers with the most companies, who tend to be professional directors."""
    return rank_top_n(
        profile, [F.desc("total_companies"), "officer_id"], count
    ).selectExpr(
        "officer_id",
        "int(position) AS position",
        "total_companies",
        "insolvent_companies",
        "dissolved_companies",
    )


def top_inflated_directors(profile: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the officers whose record is most overstated by counting dissolutions as failures."""
    inflation_sql = rounded_ratio("adverse_companies", "insolvent_companies", 1)
    with_inflation = profile.filter("insolvent_companies > 0").withColumn(
        "adverse_to_insolvent_x", F.expr(inflation_sql)
    )
    return rank_top_n(
        with_inflation, [F.desc("adverse_to_insolvent_x"), "officer_id"], count
    ).selectExpr(
        "officer_id",
        "int(position) AS position",
        "dissolved_companies",
        "insolvent_companies",
        "adverse_companies",
        "adverse_to_insolvent_x",
    )


def threshold_sweep(
    officers: DataFrame,
    profile: DataFrame,
    max_threshold: int = 20,
    min_percents: Sequence[int] = (0, 25, 50, 75),
) -> DataFrame:
    """Count flagged officers and companies over a grid of definitions, thresholds and minimum portfolio shares.

    For each definition and minimum share, an officer's ``reach`` is the highest threshold that still flags
    them, and a company's is the maximum across its officers. Thresholds are then exploded from a histogram
    of those values, so the exploded row count depends only on the grid size.
    """
    variants = {
        f"{definition}_{percent}": (definition, percent)
        for definition, percent in product(("adverse", "insolvent"), min_percents)
    }
    officer_max_thresholds = profile.selectExpr(
        "officer_id",
        *(
            f"if(100 * {definition}_companies >= {percent} * total_companies, least({definition}_companies, {max_threshold}), 0)"
            f" AS {column}"
            for column, (definition, percent) in variants.items()
        ),
    )
    company_max_thresholds = (
        join_serving_officers(officers, officer_max_thresholds)
        .groupBy("company_number")
        .agg(*(F.expr(f"max({column}) AS {column}") for column in variants))
    )
    # A placeholder row, counted as neither officer nor company, keeps the grid complete when the profile is empty.
    placeholder_row = profile.sparkSession.range(0, 1, 1, 1).select()
    unpivot_sql = explode_rows(
        {
            "definition": sql_literal(definition),
            "min_percent": sql_literal(percent),
            "reach": column,
        }
        for column, (definition, percent) in variants.items()
    )
    return (
        union_all([officer_max_thresholds, company_max_thresholds, placeholder_row])
        .selectExpr("officer_id", "company_number", unpivot_sql)
        .groupBy("definition", "min_percent", "reach")
        .agg(
            F.expr("count(officer_id) AS people"),
            F.expr("count(company_number) AS boards"),
        )
        .withColumn("threshold", F.expr(f"explode(sequence(1, {max_threshold}))"))
        .groupBy("definition", "threshold", "min_percent")
        .agg(
            F.expr("sum(if(reach >= threshold, people, 0)) AS directors_flagged"),
            F.expr("sum(people) AS directors"),
            F.expr("sum(if(reach >= threshold, boards, 0)) AS companies_flagged"),
            F.expr("sum(boards) AS companies"),
        )
    )


def _get_serving_officer_ids(officers: DataFrame) -> DataFrame:
    return officers.filter(IS_SERVING_HUMAN).select("officer_id").distinct()


def _count_base_sizes(officers: DataFrame, portfolios: DataFrame) -> list[DataFrame]:
    return [
        _get_serving_officer_ids(officers).selectExpr(
            "count(*) AS sample_active_directors"
        ),
        portfolios.selectExpr("count(*) AS directors_in_appt_history"),
    ]


def _naive_rule_sql(threshold: int) -> str:
    return f"adverse_companies >= {threshold}"


def _ratio_rule_sql(threshold: int, ratio: float) -> str:
    numerator, denominator = Fraction(str(ratio)).as_integer_ratio()
    return f"{_naive_rule_sql(threshold)} AND {denominator}BD * adverse_companies >= {numerator}BD * total_companies"


def _insolvent_rule_sql(threshold: int) -> str:
    return f"insolvent_companies >= {threshold}"


def _final_rule_count_exprs() -> list[str]:
    is_high = _insolvent_rule_sql(NETWORK_HIGH_THRESHOLD)
    is_flagged = _insolvent_rule_sql(NETWORK_MEDIUM_THRESHOLD)
    return [
        f"count_if({is_high}) AS v3_high",
        f"count_if({is_flagged} AND NOT {is_high}) AS v3_medium",
        f"count_if({is_flagged}) AS v3_flagged",
    ]


def _compute_flag_rate(profile: DataFrame, rule_sql: str) -> DataFrame:
    return profile.selectExpr(f"count_if({rule_sql}) AS flagged", "count(*) AS base")
