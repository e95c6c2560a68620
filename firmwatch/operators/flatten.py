"""Flatten stored JSON payloads into typed rows.

Every JSON leaf is read as a string and cast afterwards, so quoted numbers and booleans are supported and one
malformed value never invalidates the rest of its row. ``audit`` adds a column that identifies such values.

Strict parsing prevents the optimizer from pruning a payload's fields. Callers that need only some ``columns``
should list them, so that no other fields are parsed.
"""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from firmwatch.functions.payloads import parse_items, parse_object, build_string_schema
from firmwatch.functions.values import (
    parse_boolean,
    parse_integer,
    parse_iso_date,
    parse_columns,
)

Columns = Collection[str] | None

# Each table's columns, as expressions over its parsed payloads, and the parsers for those that need casting.
PROFILE_COLUMNS = {
    "company_name": "live.company_name",
    "live_status": "live.company_status",
    "company_type": "live.type",
    "accounts_due_on": "live.accounts.next_accounts.due_on",
    "accounts_overdue": "live.accounts.next_accounts.overdue",
    "last_accounts_type": "live.accounts.last_accounts.type",
    "conf_stmt_due": "live.confirmation_statement.next_due",
    "conf_stmt_overdue": "live.confirmation_statement.overdue",
    "has_insolvency_history": "live.has_insolvency_history",
    "has_charges": "live.has_charges",
    "has_been_liquidated": "live.has_been_liquidated",
    "date_of_creation": "live.date_of_creation",
    "active_officer_count": "board.active_count",
    "resigned_officer_count": "board.resigned_count",
    "total_officer_count": "board.total_results",
    "officers_truncated": f"{parse_integer('board.total_results')} > {parse_integer('board.items_per_page')}",
    "fetched_at": "fetched_at",
}
_PROFILE_PARSERS = {
    **dict.fromkeys(
        ["accounts_due_on", "conf_stmt_due", "date_of_creation"], parse_iso_date
    ),
    **dict.fromkeys(["accounts_overdue", "conf_stmt_overdue"], parse_boolean),
    **dict.fromkeys(
        ["has_insolvency_history", "has_charges", "has_been_liquidated"], parse_boolean
    ),
    **dict.fromkeys(
        ["active_officer_count", "resigned_officer_count", "total_officer_count"],
        parse_integer,
    ),
}

_IS_CORPORATE = "startswith(item.officer_role, 'corporate-')"
_IS_SERVING = "item.resigned_on IS NULL"

_OFFICER_COLUMNS = {
    "officer_name": "item.name",
    "officer_role": "item.officer_role",
    "person_number": "item.person_number",
    "officer_id": "nullif(split_part(item.links.officer.appointments, '/', 3), '')",
    "is_corporate": _IS_CORPORATE,
    "appointed_on": "item.appointed_on",
    "appointed_before": "item.appointed_before",
    "appointed_effective": f"coalesce({parse_iso_date('item.appointed_on')}, {parse_iso_date('item.appointed_before')})",
    "resigned_on": "item.resigned_on",
    "is_active_officer": _IS_SERVING,
    "is_pre_1992": "item.is_pre_1992_appointment <=> 'true'",
    "dob_month": "item.date_of_birth.month",
    "dob_year": "item.date_of_birth.year",
    "nationality": "item.nationality",
    "country_of_residence": "item.country_of_residence",
    "officer_postcode": "item.address.postal_code",
}
_OFFICER_PARSERS = {
    **dict.fromkeys(
        ["appointed_on", "appointed_before", "resigned_on"], parse_iso_date
    ),
    **dict.fromkeys(["dob_month", "dob_year"], parse_integer),
}

_FILING_COLUMNS = {
    f"filing_{name}": f"item.{name}"
    for name in ("date", "type", "category", "subcategory", "description")
}

_LINK_EXPRESSIONS = {
    "linked_company_number": "item.appointed_to.company_number",
    "linked_company_name": "item.appointed_to.company_name",
    "linked_company_status": "item.appointed_to.company_status",
    "officer_role": "item.officer_role",
    "appointed_on": parse_iso_date("item.appointed_on"),
    "resigned_on": parse_iso_date("item.resigned_on"),
}


def flatten_profiles(
    enrichment: DataFrame, columns: Columns = None, audit: bool = False
) -> DataFrame:
    """Return one row per stored profile, with officer counts. Companies not found by the API have all-null fields."""
    selected_exprs = _filter_expressions(PROFILE_COLUMNS, columns)
    parsed = enrichment.filter("profile IS NOT NULL").selectExpr(
        "company_number",
        "fetched_at",
        f"{parse_object('profile', _referenced_fields('live', selected_exprs))} AS live",
        f"{parse_object('officers', _referenced_fields('board', selected_exprs))} AS board",
    )
    return parse_columns(
        parsed.selectExpr("company_number", *_alias_expressions(selected_exprs)),
        _PROFILE_PARSERS,
        audit,
    )


def flatten_officers(
    enrichment: DataFrame, columns: Columns = None, audit: bool = False
) -> DataFrame:
    """Return one row per listed appointment. A malformed resignation date still marks the officer as resigned."""
    appointments = _explode_items(
        enrichment,
        ["company_number"],
        "officers",
        _filter_expressions(_OFFICER_COLUMNS, columns),
    )
    return parse_columns(appointments, _OFFICER_PARSERS, audit)


def flatten_filings(enrichment: DataFrame, audit: bool = False) -> DataFrame:
    """Return one row per listed filing, including undated filings."""
    filings = _explode_items(
        enrichment, ["company_number"], "filing_history", _FILING_COLUMNS
    )
    return parse_columns(filings, {"filing_date": parse_iso_date}, audit)


def flatten_appointments(histories: DataFrame, columns: Columns = None) -> DataFrame:
    """Return one officer-to-company link per history item, keeping duplicates and resigned appointments."""
    return _explode_items(
        histories,
        ["officer_id", "officer_name"],
        "appointments",
        _filter_expressions(_LINK_EXPRESSIONS, columns),
    )


def flatten_history_appointments(histories: DataFrame) -> DataFrame:
    """Flatten officers' appointment histories, using the same corporate and active rules as :func:`flatten_officers`."""
    columns = {
        "company_number": _LINK_EXPRESSIONS["linked_company_number"],
        "is_corporate": _IS_CORPORATE,
        "is_active_officer": _IS_SERVING,
    }
    return _explode_items(histories, ["officer_id"], "appointments", columns)


def _explode_items(
    df: DataFrame,
    passthrough_columns: list[str],
    payload_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    items = df.selectExpr(
        *passthrough_columns,
        f"explode({parse_items(payload_col, _referenced_fields('item', columns))}) AS item",
    )
    return items.selectExpr(*passthrough_columns, *_alias_expressions(columns))


def _filter_expressions(
    expressions: Mapping[str, str], columns: Columns
) -> dict[str, str]:
    return {
        name: expr
        for name, expr in expressions.items()
        if columns is None or name in columns
    }


def _alias_expressions(expressions: Mapping[str, str]) -> Iterable[str]:
    return (f"{expr} AS {name}" for name, expr in expressions.items())


def _referenced_fields(payload_alias: str, expressions: Mapping[str, str]) -> str:
    """Build a schema of the fields under ``payload_alias`` that the expressions reference."""
    return build_string_schema(
        re.findall(rf"\b{payload_alias}\.([\w.]+)", " ".join(expressions.values()))
    )
