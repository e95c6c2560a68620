"""Data quality checks: key constraints, known source issues, coverage, bias and reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from firmwatch.functions.sql import array_literal, sql_literal, is_in, explode_rows
from firmwatch.functions.values import UNREADABLE_COLUMN
from firmwatch.operators.histories import IS_FIRST_PAGE
from firmwatch.operators.merge import cross_join_totals, union_all
from firmwatch.operators.officers import IS_HUMAN, IS_SERVING_HUMAN
from firmwatch.operators.shares import count_companies, with_share
from firmwatch.policy import NO_RISK_CLASS
from firmwatch.session import checkpoint

# Reasons the network rule cannot assess a company, indexed by the furthest eligibility step any of its officers reaches.
_DROP_OUT_REASONS = (
    "no_officers",
    "no_active_officer",
    "no_human_officer",
    "no_officer_id",
    "no_history",
)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Find null and duplicate values of ``key``. ``distinct_rows`` > 1 means conflicting rows, not exact duplicates."""
    return (
        df.selectExpr(f"{key} AS key_value", "struct(*) AS content")
        .groupBy("key_value", "content")
        .count()
        .groupBy("key_value")
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS distinct_rows"))
        .filter("key_value IS NULL OR row_count > 1")
        .selectExpr(
            "key_value",
            "nvl2(key_value, 'repeated_key', 'null_key') AS problem",
            "row_count",
            "distinct_rows",
        )
    )


def audit_source_quality(
    companies: DataFrame,
    live_companies: DataFrame,
    officers: DataFrame,
    filings: DataFrame,
    histories: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Count affected and total rows for each known source issue. Each table is scanned once for all its checks."""
    live_with_registration = live_companies.join(
        companies.selectExpr("company_number", "true AS registered"),
        "company_number",
        "left",
    )
    status_conflicts = (
        links.filter("linked_company_number IS NOT NULL")
        .groupBy("linked_company_number")
        .agg(
            F.expr(
                "min(linked_company_status) <> max(linked_company_status) AS conflicting"
            )
        )
    )
    check_results = [
        _count_checks(
            live_with_registration,
            officers_truncated="officers_truncated",
            no_live_status="live_status IS NULL",
            not_on_register="registered IS NULL",
        ),
        _count_checks(
            officers,
            corporate_officer="is_corporate",
            pre_1992="is_pre_1992",
            no_officer_id="officer_id IS NULL",
            resigned_before_appointed="resigned_on < appointed_effective",
        ),
        _count_checks(filings, undated_filing="filing_date IS NULL"),
        _count_checks(
            histories.filter(IS_FIRST_PAGE), incomplete_history="NOT pages_complete"
        ),
        _count_checks(status_conflicts, status_conflict="conflicting"),
    ]
    return union_all(check_results).selectExpr(
        "*", "try_divide(affected, base) AS share"
    )


def observe_cleaning_losses(audited_df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return a DataFrame built with ``audit`` without its audit column, and an observation populated by its first action.

    The metrics are the total row count (``rows``) and the number of unparseable values, keyed by column name.
    """
    observation = Observation()
    columns = [name for name in audited_df.columns if name != UNREADABLE_COLUMN]
    typed_columns = [
        name
        for name, dtype in audited_df.dtypes
        if name in columns and dtype != "string"
    ]
    loss_metrics = (
        F.expr(f"count_if(array_contains({UNREADABLE_COLUMN}, '{name}')) AS {name}")
        for name in typed_columns
    )
    return (
        audited_df.observe(
            observation, F.expr("count(*) AS rows"), *loss_metrics
        ).select(columns),
        observation,
    )


def cleaning_losses(
    raw_df: DataFrame, metrics_by_table: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Count the register rows dropped during cleaning and the values that failed to parse, by cause.

    ``metrics_by_table`` maps table names to metrics from :func:`observe_cleaning_losses` and must include ``companies``.
    """
    losses = [
        ("companies", "company_number", "null_key", "given - numbered"),
        (
            "companies",
            "company_number",
            "repeated_key",
            f"numbered - {metrics_by_table['companies'].get('rows', 0)}",
        ),
    ]
    for table, metrics in metrics_by_table.items():
        parse_failures = {
            name: count for name, count in metrics.items() if count and name != "rows"
        }
        losses += [
            (table, name, "unreadable_value", f"{count}L")
            for name, count in parse_failures.items()
        ]
    rows_expr = explode_rows(
        {
            "table_name": sql_literal(table),
            "column_name": sql_literal(name),
            "problem": sql_literal(problem),
            "row_count": count_expr,
        }
        for table, name, problem, count_expr in losses
    )
    return raw_df.selectExpr(
        "count(*) AS given", "count(companynumber) AS numbered"
    ).selectExpr(rows_expr)


def profile_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[str], null_tokens: Sequence[str]
) -> DataFrame:
    """Profile string columns per named ``snapshot``: missing values, ``null_tokens`` matches and value statistics.

    The distinct count, maximum length and mode exclude missing values and null tokens; ties for the mode go to the
    smallest value. Values are partially aggregated before the shuffle, so a very common value does not cause skew.
    """
    unpivot_expr = explode_rows(
        {"column_name": sql_literal(name), "value": name} for name in columns
    )
    # Add a zero-count placeholder per column so that empty tables still appear in the output.
    placeholder_expr = explode_rows(
        {"column_name": sql_literal(name), "value": "string(NULL)"} for name in columns
    )
    unpivoted_dfs = []
    for name, table in tables.items():
        unpivoted_dfs.append(
            table.selectExpr(
                f"{sql_literal(name)} AS snapshot", unpivot_expr, "1L AS rows"
            )
        )
        unpivoted_dfs.append(
            table.sparkSession.sql(
                f"SELECT {sql_literal(name)} AS snapshot, {placeholder_expr}, 0L AS rows"
            )
        )

    is_null_token = f"value <> '' AND {is_in('value', null_tokens)}"
    valid_value_filter = (
        f"FILTER (WHERE value <> '' AND NOT {is_in('value', null_tokens)})"
    )
    return (
        union_all(unpivoted_dfs)
        .groupBy("snapshot", "column_name", "value")
        .agg(F.expr("sum(rows) AS rows"))
        .groupBy("snapshot", "column_name")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(value <> '', 0, rows)) AS missing_values"),
            F.expr(f"sum(if({is_null_token}, rows, 0)) AS token_values"),
            F.expr(f"count(*) {valid_value_filter} AS distinct_values"),
            F.expr(f"max(length(value)) {valid_value_filter} AS max_length"),
            F.expr(
                f"min_by(value, struct(-rows, value)) {valid_value_filter} AS top_value"
            ),
            F.expr(f"coalesce(max(rows) {valid_value_filter}, 0) AS top_count"),
        )
    )


def compute_network_coverage(
    live_companies: DataFrame, officers: DataFrame, network_flags: DataFrame
) -> DataFrame:
    """Count the enriched companies that the network rule can assess, and the rest by exclusion reason."""
    step_expr = f"""CASE
        WHEN {IS_SERVING_HUMAN} THEN 4 WHEN is_active_officer AND {IS_HUMAN} THEN 3 WHEN is_active_officer THEN 2 ELSE 1
    END"""
    max_steps = officers.groupBy("company_number").agg(
        F.expr(f"max({step_expr}) AS step")
    )
    reason_expr = f"nvl2(network_risk_level, 'assessable', {array_literal(_DROP_OUT_REASONS)}[coalesce(step, 0)])"
    coverage_reasons = (
        live_companies.join(max_steps, "company_number", "left")
        .join(network_flags, "company_number", "left")
        .withColumn("reason", F.expr(reason_expr))
    )
    return with_share(
        count_companies(
            coverage_reasons,
            ["reason"],
            "count_if(officers_truncated) AS truncated_lists",
        )
    )


def compute_extraction_coverage(
    companies: DataFrame,
    live_companies: DataFrame,
    latest_filings: DataFrame,
    fetched_documents: DataFrame,
    extracted_flags: DataFrame,
) -> DataFrame:
    """Count enriched companies by incorporation year and extraction outcome: extracted, or the reason why not."""
    enriched_companies = companies.join(live_companies, "company_number", "left_semi")
    for stage, stage_df in (
        ("linked", latest_filings),
        ("fetched", fetched_documents),
        ("read", extracted_flags),
    ):
        enriched_companies = enriched_companies.join(
            stage_df.selectExpr("company_number", f"true AS {stage}"),
            "company_number",
            "left",
        )
    coverage_reasons = enriched_companies.selectExpr(
        """CASE
            WHEN read THEN 'extracted'
            WHEN linked IS NULL THEN 'no_linked_document'
            WHEN fetched IS NULL THEN 'not_fetched'
            ELSE 'not_extractable'
        END AS reason""",
        "year(incorporation_date) AS incorporation_year",
    )
    counts = count_companies(coverage_reasons, ["reason", "incorporation_year"])
    return with_share(counts, within="incorporation_year", name="share_of_year")


def compute_cohort_bias(
    risk_fact: DataFrame, flag_col: str = "f_accounts_overdue"
) -> DataFrame:
    """Compute an overdue flag's rate for enriched and unenriched companies, with binomial standard errors."""
    cohorts = risk_fact.selectExpr(
        "if(is_enriched, 'enriched', 'bulk') AS cohort", flag_col
    )
    return count_companies(
        cohorts, ["cohort"], f"count_if({flag_col}) AS overdue"
    ).selectExpr(
        "*",
        "overdue / companies AS overdue_rate",
        "sqrt(overdue_rate * (1 - overdue_rate) / companies) AS standard_error",
    )


def compare_register_to_live(
    companies: DataFrame, live_companies: DataFrame
) -> DataFrame:
    """Cross-tabulate the register's status and overdue values against the live values to measure staleness."""

    def select_as_strings(df: DataFrame, status_col: str, alias: str) -> DataFrame:
        value_exprs = (
            f"coalesce(string({name}), '(none)')"
            for name in (status_col, "accounts_overdue", "conf_stmt_overdue")
        )
        return df.selectExpr(
            "company_number", f"array({', '.join(value_exprs)}) AS {alias}"
        )

    unpivot_expr = explode_rows(
        {
            "field": sql_literal(name),
            "bulk_value": f"bulk[{index}]",
            "live_value": f"live[{index}]",
        }
        for index, name in enumerate(
            ("status", "accounts_overdue", "conf_stmt_overdue")
        )
    )
    joined_df = select_as_strings(companies, "company_status", "bulk").join(
        select_as_strings(live_companies, "live_status", "live"), "company_number"
    )
    counts = checkpoint(
        count_companies(
            joined_df.selectExpr(unpivot_expr), ["field", "bulk_value", "live_value"]
        )
    )
    total_companies = (
        counts.filter("field = 'status'").selectExpr("sum(companies)").scalar()
    )
    return counts.withColumn("share", F.col("companies") / total_companies)


def result_set_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct rows present on only one side, matching columns by position with null-safe equality.

    A single aggregation over the union replaces two set differences.
    """
    combined_df = actual.selectExpr("*", "true AS is_actual").union(
        expected.selectExpr("*", "false")
    )
    return (
        combined_df.groupBy(actual.columns)
        .agg(
            F.expr("bool_or(is_actual) AS in_actual"),
            F.expr("bool_or(NOT is_actual) AS in_expected"),
        )
        .filter("in_actual <> in_expected")
        .select(
            F.expr("if(in_actual, 'only_actual', 'only_expected') AS side"),
            *actual.columns,
        )
    )


def reconcile_exports(
    risk_fact: DataFrame,
    directors: DataFrame,
    wide_export: DataFrame,
    masked_directors: DataFrame,
) -> DataFrame:
    """Reconcile four control counts between the warehouse tables and the exported tables."""

    def compute_control_counts(
        companies: DataFrame,
        is_network_flagged: str,
        directors_df: DataFrame,
        alias: str,
    ) -> DataFrame:
        company_counts = _count_checks(
            companies,
            enriched_companies="is_enriched",
            extracted_companies="is_ai_extracted",
            network_flagged_companies=is_network_flagged,
        )
        counts = company_counts.unionByName(
            _count_checks(
                directors_df, flagged_directors=f"classification <> '{NO_RISK_CLASS}'"
            )
        )
        return counts.selectExpr("check_name AS measure", f"affected AS {alias}")

    source_counts = compute_control_counts(
        risk_fact,
        "f_network_risk_high OR f_network_risk_medium",
        directors,
        "source_count",
    )
    export_counts = compute_control_counts(
        wide_export,
        "flag_network_high = 1 OR flag_network_medium = 1",
        masked_directors,
        "export_count",
    )
    return source_counts.join(export_counts, "measure").selectExpr(
        "*", "source_count = export_count AS matches"
    )


def _count_checks(df: DataFrame, **conditions: str) -> DataFrame:
    counts = df.selectExpr(
        "count(*) AS base",
        *(f"count_if({condition}) AS {name}" for name, condition in conditions.items()),
    )
    return counts.selectExpr(
        explode_rows(
            {"check_name": sql_literal(name), "affected": name} for name in conditions
        ),
        "base",
    )
