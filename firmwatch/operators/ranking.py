"""Global row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmwatch.functions.sql import array_literal
from firmwatch.operators.skew import salted_join
from firmwatch.session import checkpoint

SortOrder = Sequence[Column | str]

# Largest top-N that is merged in a single task; larger limits use the distributed sort.
MAX_SINGLE_TASK_HEAD = 10_000

# Number of low bits in which monotonically_increasing_id stores the row offset within a partition.
_ROW_OFFSET_BITS = 33


def with_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based ``position`` column. ``order_by`` must not produce ties.

    A range-partitioned sort orders rows across partitions, even if the leading sort key is skewed.
    Each row's position is its offset within its partition plus the sizes of all preceding partitions. Only
    those sizes are collected, and the checkpoint keeps them valid if an executor is lost. Sampling the range
    boundaries recomputes any transformations in ``df`` after its last shuffle.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS slot")
    )
    partition_id_expr = f"CAST(shiftright(slot, {_ROW_OFFSET_BITS}) AS INT)"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_expr)).count().collect()
    )
    partition_offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    position_expr = f"{array_literal(partition_offsets)}[{partition_id_expr}] + (slot & {2**_ROW_OFFSET_BITS - 1}) + 1"
    return sorted_df.withColumn("position", F.expr(position_expr)).drop("slot")


def with_position_in_group(
    df: DataFrame, group_col: str, order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``position`` within each non-null ``group_col`` value. Safe for arbitrarily large groups."""
    ranked_df = with_position(df, [group_col, *order_by])
    group_offsets = ranked_df.groupBy(group_col).agg(
        F.expr("min(position) - 1 AS earlier")
    )
    joined_df = salted_join(ranked_df, group_offsets, group_col, spread_by="position")
    return joined_df.withColumn("position", F.expr("position - earlier")).drop(
        "earlier"
    )


def rank_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with their ``position``."""
    if n > MAX_SINGLE_TASK_HEAD:
        return with_position(df, order_by).filter(f"position <= {n}")
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def rank_rows(
    df: DataFrame, order_by: SortOrder, limit: int | None = None
) -> DataFrame:
    """Add ``position``, keeping only the top ``limit`` rows if a limit is given."""
    return (
        with_position(df, order_by)
        if limit is None
        else rank_top_n(df, order_by, limit)
    )


def limit_rows(df: DataFrame, order_by: SortOrder, limit: int | None) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, or all rows unsorted if ``limit`` is None."""
    return df if limit is None else rank_top_n(df, order_by, limit).drop("position")
