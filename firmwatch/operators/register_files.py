"""Parse the lines of the register's CSV files into a single table of string columns.

Spark's built-in CSV source matches columns across files by position and does not report why it dropped a
line. The files in a download differ in header spelling and column order, so each line is parsed individually
and mapped to columns using its own file's header.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import sql_literal, is_in
from firmwatch.functions.text import UNICODE_WHITESPACE, count_char, strip_chars
from firmwatch.operators.ranking import with_position_in_group
from firmwatch.operators.skew import lookup_join
from firmwatch.session import checkpoint

# Glob pattern for register file names.
FILE_PATTERN = "BasicCompanyData*.csv"

# Maximum rows per file in a trial load.
TRIAL_ROW_LIMIT = 10_000

# Missing-value markers commonly written by spreadsheets and DataFrame libraries.
COMMON_NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# More distinct header names than this indicates that the files have no header rows.
MAX_COLUMNS = 2000

_HEADER_PADDING = UNICODE_WHITESPACE + '"\ufeff'
_QUOTED_START_PATTERN = r'(^|,)(?:"[^"]*+")++'
_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


class RegisterParseResult(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize the column names of a DataFrame from another reader to match those from :func:`parse_register`."""
    names = (name.strip(_HEADER_PADDING).lower() for name in df.columns)
    return df.toDF(*(name.replace(".", "_").replace(" ", "_") for name in names))


def parse_register(
    lines: DataFrame, rows_per_file: int | None = None, null_tokens: Sequence[str] = ()
) -> RegisterParseResult:
    """Parse ``(file_path, line_no, line)`` rows into register rows and rejected lines.

    The schema is the union of all register file headers. Values are untrimmed strings; only empty fields and
    ``null_tokens`` become null. Short lines are padded with nulls and empty lines are skipped. A line with
    unbalanced quotes or more fields than its header is rejected with its file path, line number and reason.

    Raises ``FileNotFoundError`` if no file name matches ``FILE_PATTERN``.
    """
    register_lines = lines.filter(
        f"substring_index(file_path, '/', -1) LIKE {sql_literal(FILE_PATTERN.replace('*', '%'))}"
    )
    headers = checkpoint(
        register_lines.filter("line_no = 1").selectExpr(
            "file_path", f"{_header_names_expr('line')} AS names"
        )
    )
    columns, max_fields = _merge_header_columns(headers)

    index_exprs = (
        f"nullif(array_position(names, {sql_literal(name)}), 0) - 1" for name in columns
    )
    file_layouts = headers.selectExpr(
        "file_path",
        "size(names) AS width",
        f"CAST(array({', '.join(index_exprs)}) AS ARRAY<INT>) AS places",
    )
    records = lookup_join(
        register_lines.filter("line_no > 1 AND line <> ''"),
        file_layouts,
        "file_path",
        spread_by="line_no",
    )
    validated_df = records.withColumn(
        "reason", F.expr(_reject_reason_expr("line", "width"))
    )

    accepted_df = validated_df.filter("reason IS NULL")
    if rows_per_file is not None:
        accepted_df = with_position_in_group(
            accepted_df, "file_path", ["line_no"]
        ).filter(f"position <= {rows_per_file}")
    return RegisterParseResult(
        rows=_split_into_columns(accepted_df, columns, max_fields, null_tokens),
        rejects=validated_df.filter("reason IS NOT NULL").select(
            "file_path", "line_no", "line", "reason"
        ),
    )


def _header_names_expr(line_col: str) -> str:
    fields_expr = (
        f"regexp_extract_all(concat(',', {line_col}), {sql_literal(_FIELD_PATTERN)})"
    )
    return f"transform({fields_expr}, name -> translate(lower({strip_chars('name', _HEADER_PADDING)}), '. ', '__'))"


def _merge_header_columns(headers: DataFrame) -> tuple[list[str], int]:
    """Return the merged column names, ordered by header position, and the number of fields in the widest header."""
    header_fields = (
        headers.selectExpr("posexplode(names) AS (place, name)")
        .groupBy("name")
        .agg(F.expr("max(place) AS place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if not header_fields:
        raise FileNotFoundError(f"the download holds no file named {FILE_PATTERN}")
    if len(header_fields) > MAX_COLUMNS:
        raise ValueError(
            f"the register files name more than {MAX_COLUMNS} columns; are their headers missing?"
        )
    return [name for name, _ in header_fields if name], header_fields[-1].place + 1


def _reject_reason_expr(line_col: str, width_col: str) -> str:
    """Build SQL for a line's rejection reason, or null if it is valid.

    Quoted commas are only checked when the raw comma count is too high.
    """
    unquoted_expr = (
        f"regexp_replace({line_col}, {sql_literal(_QUOTED_START_PATTERN)}, '$1')"
    )
    quote_count = count_char(line_col, '"')
    comma_count = count_char(line_col, ",")
    delimiter_count = count_char(unquoted_expr, ",")
    return f"""CASE
        WHEN {width_col} IS NULL THEN 'no_header'
        WHEN {quote_count} % 2 = 1 THEN 'unbalanced_quotes'
        WHEN {comma_count} >= {width_col} AND {delimiter_count} >= {width_col} THEN 'too_many_fields'
    END"""


def _split_into_columns(
    accepted_df: DataFrame,
    columns: list[str],
    max_fields: int,
    null_tokens: Sequence[str],
) -> DataFrame:
    field_names = [f"field_{index}" for index in range(max_fields)]
    record = F.from_csv(
        "line", ", ".join(f"{field} STRING" for field in field_names), {"escape": '"'}
    )
    value_exprs = (f"get(fields, places[{index}])" for index in range(len(columns)))
    return (
        accepted_df.select("places", record.alias("record"))
        .selectExpr(
            "places",
            f"array({', '.join(f'record.{field}' for field in field_names)}) AS fields",
        )
        .selectExpr(
            *(
                f"if({is_in(value_expr, null_tokens)}, NULL, {value_expr})"
                for value_expr in value_exprs
            )
        )
        .toDF(*columns)
    )
