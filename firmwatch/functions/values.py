"""Parsers that convert strings to typed values. Each returns null for invalid input instead of raising."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from firmwatch.functions.sql import sql_literal

UNREADABLE_COLUMN = "unreadable"

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format."""
    return f"if({text} RLIKE {sql_literal(_ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_day_first_date(text: str) -> str:
    """Parse a day/month/year date, with or without zero padding."""
    pattern = sql_literal(_DAY_FIRST_DATE_PATTERN)
    return f"if({text} RLIKE {pattern}, try_cast(regexp_replace({text}, {pattern}, '$3-$2-$1') AS DATE), NULL)"


def parse_boolean(text: str) -> str:
    """Parse exactly ``true`` or ``false``, rejecting the other spellings that a cast accepts."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_integer(text: str) -> str:
    """Parse a 32-bit integer."""
    return f"try_cast({text} AS INT)"


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], str]], audit: bool
) -> DataFrame:
    """Parse the string columns named in ``parsers``, preserving column names and order.

    With ``audit``, append an ``unreadable`` column listing the columns whose non-empty value failed to parse.
    """
    parsers = {name: parser for name, parser in parsers.items() if name in df.columns}
    select_exprs = [
        f"{parsers[name](name)} AS {name}" if name in parsers else name
        for name in df.columns
    ]
    if audit:
        failure_exprs = (
            f"if({name} <> '' AND {parser(name)} IS NULL, '{name}', NULL)"
            for name, parser in parsers.items()
        )
        select_exprs.append(
            f"array_compact(array({', '.join(failure_exprs)})) AS {UNREADABLE_COLUMN}"
        )
    return df.selectExpr(*select_exprs)
