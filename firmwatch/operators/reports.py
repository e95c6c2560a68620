"""Report tables and the dashboard queries that run on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import assign_band, sql_literal, is_in, explode_rows
from firmwatch.operators.ranking import rank_rows
from firmwatch.operators.shares import count_companies, with_share
from firmwatch.operators.skew import lookup_join
from firmwatch.operators.star import CREATION_DATE_EXPR, CURRENT_STATUS_EXPR
from firmwatch.policy import (
    DISCLOSURE_EVIDENCE_COLUMNS,
    HIGH_RISK_CLASS,
    MEDIUM_RISK_CLASS,
    RULES,
    SCORE_BANDS,
    Rule,
)

RISK_LABELS = {
    HIGH_RISK_CLASS: "High",
    MEDIUM_RISK_CLASS: "Medium",
    "network_risk_low": "Low",
}

# Company columns for the wide report, selected directly from the signals already joined for scoring.
REPORTED_SIGNALS = (
    "company_number",
    "company_name",
    CURRENT_STATUS_EXPR,
    "company_type",
    "post_town",
    CREATION_DATE_EXPR,
    "sic_code",
    "is_enriched",
    "is_ai_extracted",
)

_COMPANY_ATTRIBUTES = (
    "company_name",
    "company_status",
    "company_type",
    "post_town",
    "date_of_creation",
)
_PORTFOLIO_COUNT_COLUMNS = (
    "total_companies",
    "insolvent_companies",
    "dissolved_companies",
)


def company_risk(
    risk_fact: DataFrame,
    companies: DataFrame,
    sectors: DataFrame,
    rules: Sequence[Rule] = RULES,
    all_flags: bool = False,
) -> DataFrame:
    """Build the wide report from the risk fact and the company and sector dimensions, with flags as 1 or 0."""
    company_scores = risk_fact.drop(*_COMPANY_ATTRIBUTES).join(
        companies.select("company_number", *_COMPANY_ATTRIBUTES),
        "company_number",
        "left",
    )
    return build_wide_report(company_scores, sectors, rules, all_flags)


def build_wide_report(
    company_scores: DataFrame,
    sectors: DataFrame,
    rules: Sequence[Rule] = RULES,
    all_flags: bool = False,
) -> DataFrame:
    """Build the wide report from scores that already include ``REPORTED_SIGNALS``, avoiding another company join."""
    return lookup_join(
        company_scores, sectors, "sic_code", spread_by="company_number"
    ).selectExpr(
        "company_number",
        *_COMPANY_ATTRIBUTES,
        "sic_description",
        "risk_score",
        "risk_tier",
        "is_enriched",
        "is_ai_extracted",
        *(
            f"int({rule.name}) AS {rule.report_column}"
            for rule in rules
            if rule.published or all_flags
        ),
    )


def unpivot_flags(
    risk_fact: DataFrame, rules: Sequence[Rule] = RULES, all_flags: bool = False
) -> DataFrame:
    """Unpivot the flag columns to one row per company and raised flag, with the flag's label and severity."""
    flag_rows_expr = explode_rows(
        {
            "fired": rule.name,
            "flag_name": sql_literal(rule.label),
            "flag_severity": sql_literal(rule.severity),
        }
        for rule in rules
        if rule.published or all_flags
    )
    return (
        risk_fact.selectExpr(
            "company_number", "company_name", "risk_tier", flag_rows_expr
        )
        .filter("fired")
        .drop("fired")
    )


def portfolio_kpis(wide: DataFrame) -> DataFrame:
    """Compute the dashboard's headline KPIs as a single row."""
    has_disclosure_flag = " OR ".join(
        f"flag_{name} = 1" for name in DISCLOSURE_EVIDENCE_COLUMNS
    )
    return wide.selectExpr(
        "count(*) AS total_companies",
        "count_if(risk_tier = 'High') AS high_risk",
        "count_if(risk_tier = 'Medium') AS medium_risk",
        "try_divide(count_if(risk_tier = 'High'), count(*)) AS high_risk_share",
        f"count_if({has_disclosure_flag}) AS ai_flagged_companies",
    )


def compute_tier_distribution(wide: DataFrame) -> DataFrame:
    """Compute each risk tier's company count and share of the register, ranked by descending count."""
    return with_share(count_companies(wide, ["risk_tier"])).selectExpr(
        "risk_tier",
        "row_number() OVER (ORDER BY companies DESC, risk_tier) AS position",
        "companies",
        "share",
    )


def flag_volume(long: DataFrame) -> DataFrame:
    """Count companies per flag, ranked by descending count. The unpartitioned window covers only one row per rule."""
    return count_companies(
        long.filter("company_number IS NOT NULL"), ["flag_name", "flag_severity"]
    ).selectExpr(
        "flag_name",
        "row_number() OVER (ORDER BY companies DESC, flag_name) AS position",
        "flag_severity",
        "companies",
    )


def build_watchlist(
    wide: DataFrame, limit: int | None = None, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Rank companies by descending risk score, keeping the top ``limit`` if given."""
    display_columns = [
        "company_name",
        "company_status",
        "post_town",
        "sic_description",
        "risk_score",
        "risk_tier",
    ]
    companies = wide.select("company_number", *display_columns, *extra_columns)
    return rank_rows(
        companies, [F.desc("risk_score"), "company_number"], limit
    ).selectExpr(
        "company_number",
        "position",
        *display_columns,
        f"{assign_band('risk_score', SCORE_BANDS)} AS score_band",
        *extra_columns,
    )


def filter_report(
    wide: DataFrame,
    long: DataFrame,
    tiers: Sequence[str] | None = None,
    flags: Sequence[str] | None = None,
) -> DataFrame:
    """Return the companies in ``tiers``, each with its total flag count and the raised flags that match ``flags``.

    As on the dashboard, the tier filter also applies to the flag rows, but the flag filter never removes a company.
    Passing None disables a filter.
    """
    tier_filter = "true" if tiers is None else is_in("risk_tier", tiers)
    flag_filter = "true" if flags is None else is_in("flag_name", flags)
    flag_summary = (
        long.filter(tier_filter)
        .groupBy("company_number")
        .agg(
            F.expr("count(*) AS raised"),
            F.expr(
                f"sort_array(collect_list(if({flag_filter}, flag_name, NULL))) AS names"
            ),
        )
    )
    return (
        wide.filter(tier_filter)
        .join(flag_summary, "company_number", "left")
        .selectExpr(
            "company_number",
            "risk_tier",
            "risk_score",
            "coalesce(raised, 0) AS all_flags",
            "bigint(coalesce(array_size(names), 0)) AS chosen_flags",
            "concat_ws('; ', names) AS chosen_names",
        )
    )


def director_summary(masked: DataFrame) -> DataFrame:
    """Sum company counts per director alias and risk label, ranked by descending insolvency count."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in RISK_LABELS.items()
    )
    totals = masked.groupBy(
        "director",
        F.expr(f"CASE classification {when_clauses} ELSE 'None' END AS risk_label"),
    ).agg(*(F.expr(f"sum({name}) AS {name}") for name in _PORTFOLIO_COUNT_COLUMNS))
    order = [F.desc("insolvent_companies"), "director", "risk_label"]
    return rank_rows(totals, order).select(
        "director", "risk_label", "position", *_PORTFOLIO_COUNT_COLUMNS
    )


def rank_directors_by_insolvency(
    masked: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank director aliases by total insolvent companies, keeping the top ``limit`` if given."""
    totals = masked.groupBy("director").agg(
        F.expr("sum(insolvent_companies) AS insolvent_companies")
    )
    order = [F.desc("insolvent_companies"), "director"]
    return rank_rows(totals, order, limit).select(
        "director", "position", "insolvent_companies"
    )
