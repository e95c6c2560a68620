"""Building blocks for Spark SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date


def sql_literal(value: str | int | float | date) -> str:
    """Format ``value`` as a SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"{value!r}D" if isinstance(value, float) else repr(value)


def array_literal(values: Iterable[str | int]) -> str:
    """Format ``values`` as a SQL array literal."""
    return f"array({', '.join(map(sql_literal, values))})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of ``choices``. Null for a null value, unless ``choices`` is empty."""
    in_list = ", ".join(map(sql_literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def assign_band(value: str, thresholds: Sequence[tuple[str, int]]) -> str:
    """Return the label of the first ``(label, lower_bound)`` that ``value`` meets, defaulting to the last label."""
    *upper_bands, (default_label, _) = thresholds
    branches = " ".join(
        f"WHEN {value} >= {lower_bound} THEN {sql_literal(label)}"
        for label, lower_bound in upper_bands
    )
    return f"CASE {branches} ELSE {sql_literal(default_label)} END"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator expression that expands each input row into one row per ``{column: expression}`` mapping."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def evaluate_once(value: str) -> str:
    """Wrap ``value`` in a single-row generator so that it is evaluated only once.

    Catalyst inlines a projected expression into every downstream filter that references it, but does not inline
    generator output. Use this for expensive parsing whose result is filtered on.
    """
    return f"explode(array({value}))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide two integers, rounding half up without floating-point error. Null if the denominator is zero."""
    dividend, divisor = (
        f"CAST({operand} AS DECIMAL(28, 0))"
        for operand in (numerator, f"nullif({denominator}, 0)")
    )
    scaled_quotient = (
        f"(abs({dividend}) * {2 * 10**places} + {divisor}) div (2 * {divisor})"
    )
    return f"(if({dividend} < 0, -1, 1) * ({scaled_quotient}) / {10**places})"
