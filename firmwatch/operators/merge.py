"""DataFrame helpers for deduplication, upserts and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, breaking ties on the other columns left to right, nulls lowest.

    This is an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    max_rows = df.groupBy(*key).agg(
        F.expr(f"max(struct({', '.join(sort_columns)})) AS kept")
    )
    return max_rows.selectExpr(
        *(name if name in key else f"kept.{name}" for name in df.columns)
    )


def upsert(current: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert the rows of ``updates`` into ``current``, replacing whole rows that have the same key."""
    unchanged = current.join(updates.select(*key), list(key), "left_anti")
    return unchanged.select(*current.columns).unionByName(updates)


def drop_stale_updates(
    updates: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop the ``updates`` that sort before the ``stored`` row with the same key, comparing on ``order_by``."""
    sort_key = f"struct({', '.join(order_by)})"
    joined = updates.join(
        stored.selectExpr(*key, f"{sort_key} AS stored_place"), list(key), "left"
    )
    return joined.filter(f"stored_place IS NULL OR {sort_key} >= stored_place").select(
        updates.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(totals)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
