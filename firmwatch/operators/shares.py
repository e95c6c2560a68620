"""Aggregation helpers for company counts and their share of a total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_companies(
    df: DataFrame, group_by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Count the rows per group as ``companies``, followed by any aggregate expressions in ``extra_aggs``."""
    return df.groupBy(*group_by).agg(
        F.expr("count(*) AS companies"), *map(F.expr, extra_aggs)
    )


def with_share(
    counts: DataFrame, within: str | None = None, name: str = "share"
) -> DataFrame:
    """Add each row's fraction of total ``companies``, overall or partitioned by the ``within`` column.

    Each window partition runs in a single task, so use this only for low-cardinality groups such as tiers or reasons.
    """
    window_spec = f"PARTITION BY {within}" if within else ""
    return counts.selectExpr(
        "*", f"companies / sum(companies) OVER ({window_spec}) AS {name}"
    )
