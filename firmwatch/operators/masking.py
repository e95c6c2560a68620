"""Pseudonymise officers and validate the aliases before publication."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import array_literal
from firmwatch.operators.merge import union_all

# A published alias is ALIAS_PREFIX followed by ALIAS_WIDTH upper-case hexadecimal digits.
ALIAS_PREFIX = "DIR-"
ALIAS_WIDTH = 8


def mask_directors(
    directors: DataFrame, salt: str, width: int = ALIAS_WIDTH
) -> DataFrame:
    """Replace each officer's id and name with a stable alias; officers whose aliases collide keep separate rows.

    The salt is passed as a scalar subquery rather than a literal, so it never appears in query plans or event logs.
    """
    if not salt:
        raise ValueError(
            "a salt is required: unsalted aliases can be reversed from public officer ids"
        )
    salt_subquery = directors.sparkSession.createDataFrame(
        pa.table({"secret": [salt]})
    ).scalar()
    return directors.withColumn(
        "digest", F.md5(F.concat("officer_id", salt_subquery))
    ).selectExpr(
        f"concat('{ALIAS_PREFIX}', upper(left(digest, {width}))) AS director",
        "total_companies",
        "insolvent_companies",
        "dissolved_companies",
        "classification",
    )


def find_malformed_aliases(masked: DataFrame, width: int = ALIAS_WIDTH) -> DataFrame:
    """Return the rows whose ``director`` is not a well-formed alias, and so might leak a name or an id."""
    return masked.filter(_is_malformed_expr(str(width)))


def count_alias_violations(
    masked: DataFrame, widths: Sequence[int] = (ALIAS_WIDTH,)
) -> DataFrame:
    """Count malformed aliases and alias collisions, returning one row per width.

    ``masked`` must hold aliases of the maximum width; narrower aliases are derived by truncation.
    """
    explode_widths = f"explode({array_literal(widths)}) AS width"
    truncated_alias = f"if(width = {max(widths)}, director, left(director, {len(ALIAS_PREFIX)} + width)) AS director"
    alias_counts = (
        masked.selectExpr("director", explode_widths)
        .groupBy("width", F.expr(truncated_alias))
        .count()
    )
    zero_counts = masked.sparkSession.sql(f"SELECT {explode_widths}, 0L AS count")
    return (
        union_all([alias_counts, zero_counts])
        .groupBy("width")
        .agg(
            F.expr("sum(count) AS officers"),
            F.expr("count(director) AS aliases"),
            F.expr(
                f"count_if(count > 0 AND {_is_malformed_expr('width')}) AS malformed"
            ),
            F.expr("count_if(count > 1) AS shared_aliases"),
            F.expr("sum(if(count > 1, count, 0)) AS officers_affected"),
        )
        .selectExpr("*", "malformed = 0 AND shared_aliases = 0 AS passed")
    )


def _is_malformed_expr(width: str) -> str:
    is_well_formed = rf"director RLIKE r'^{ALIAS_PREFIX}[0-9A-F]+\z' AND length(director) = {len(ALIAS_PREFIX)} + {width}"
    return f"({is_well_formed}) IS NOT TRUE"
