"""Clean the raw company register and compare register snapshots."""

from datetime import date

from pyspark.sql import DataFrame

from firmwatch.functions.sql import sql_literal
from firmwatch.functions.values import parse_day_first_date, parse_columns
from firmwatch.operators.merge import deduplicate_by_max
from firmwatch.policy import ACTIVE_REGISTER_STATUS

DATE_COLUMNS = ("incorporation_date", "accounts_next_due", "conf_stmt_next_due")
COMPARED_COLUMNS = (
    "company_name",
    "company_status",
    "postcode_key",
    "post_town",
    *DATE_COLUMNS,
    "sic_text",
)


def clean_companies(raw_df: DataFrame, audit: bool = False) -> DataFrame:
    """Return one typed row per company number, with a normalized postcode key and the SIC code extracted from its text.

    Deduplication keeps the maximum row per company number, so the result doesn't depend on file order.
    """
    normalized_df = raw_df.filter("companynumber IS NOT NULL").selectExpr(
        "companynumber AS company_number",
        "trim(companyname) AS company_name",
        "companystatus AS company_status",
        r"upper(regexp_replace(coalesce(regaddress_postcode, ''), r'\s+', '')) AS postcode_key",
        "regaddress_posttown AS post_town",
        "incorporationdate AS incorporation_date",
        "accounts_nextduedate AS accounts_next_due",
        "confstmtnextduedate AS conf_stmt_next_due",
        "nullif(substring_index(siccode_sictext_1, ' - ', 1), '') AS sic_code",
        "siccode_sictext_1 AS sic_text",
    )
    typed_df = parse_columns(
        normalized_df, dict.fromkeys(DATE_COLUMNS, parse_day_first_date), audit
    )
    return deduplicate_by_max(typed_df, ["company_number"])


def with_overdue_flags(companies: DataFrame, as_of: date) -> DataFrame:
    """Add ``is_active`` and the two overdue flags; a flag is null (unknown) for an active company with no due date."""
    is_active = f"company_status = {sql_literal(ACTIVE_REGISTER_STATUS)}"
    return companies.selectExpr(
        "*",
        f"{is_active} AS is_active",
        f"{is_active} AND accounts_next_due < {sql_literal(as_of)} AS accounts_overdue",
        f"{is_active} AND conf_stmt_next_due < {sql_literal(as_of)} AS conf_stmt_overdue",
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return companies added, removed or changed between two cleaned snapshots. Nulls and empty strings compare equal."""

    def select_as_struct(companies: DataFrame, alias: str) -> DataFrame:
        return companies.selectExpr(
            "company_number", f"struct({', '.join(COMPARED_COLUMNS)}) AS {alias}"
        )

    def is_unchanged_expr(column: str) -> str:
        if column in DATE_COLUMNS:
            return f"old.{column} <=> new.{column}"
        return f"coalesce(old.{column}, '') = coalesce(new.{column}, '')"

    changed_columns_expr = ", ".join(
        f"if({is_unchanged_expr(column)}, NULL, '{column}')"
        for column in COMPARED_COLUMNS
    )
    return (
        select_as_struct(old_df, "old")
        .join(select_as_struct(new_df, "new"), "company_number", "full")
        .selectExpr(
            "company_number",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_expr})) AS changed_columns",
            "old.company_status AS old_status",
            "new.company_status AS new_status",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
