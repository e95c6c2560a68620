"""Join helpers for skewed data, where one key holds a large share of the rows.

Adaptive query execution (AQE) only splits a skewed partition when both sides of the join come directly from a
shuffle, which is not the case when one side is aggregated by the join key. These helpers salt explicitly.
Data size affects only the join strategy, never the result, and tables are always measured before being broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.functions.sql import is_in
from firmwatch.session import checkpoint

# Target rows per key for a single task; keys with more rows are split into salt buckets of about this size.
ROWS_PER_SALT_CONF = "spark.firmwatch.sliceRows"
DEFAULT_ROWS_PER_SALT = 100_000

# Maximum size of a broadcast table, measured in bytes of serialized JSON.
BROADCAST_BYTES_CONF = "spark.firmwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

# Maximum number of keys to inline in an IN filter, where predicate pushdown can skip Parquet files and pages.
LISTED_KEYS = 1000


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys of ``df`` too large for one task, with their salt bucket count in ``slices``, or None if none are.

    The result is checkpointed so that AQE can split a skewed join against it when it is too large to broadcast.
    """
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_CONF, str(DEFAULT_ROWS_PER_SALT))
    )
    salt_counts = df.groupBy(key).agg(
        F.expr(f"CAST(ceil(count(*) / {rows_per_salt}) AS INT) AS slices")
    )
    hot_keys = salt_counts.filter("slices > 1")
    return (
        broadcast_if_small(checkpoint(hot_keys))
        if hot_keys.limit(1).collect()
        else None
    )


def salt_expr(spread_by: str, num_salts_col: str = "slices") -> str:
    """Return a SQL expression for a row's salt. It is hash-based, so task retries assign the same salt."""
    return f"pmod(hash({spread_by}), coalesce({num_salts_col}, 1))"


def explode_salts_expr(num_salts_col: str = "slices") -> str:
    """Return a SQL generator expression that replicates a row once per salt value of its key."""
    return f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))"


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a ``key`` that may be skewed in ``left``; ``how`` is inner, left, left_semi or left_anti.

    Rows with a hot key are salted by hashing the ``spread_by`` columns, and only the hot keys' rows in ``right``
    are replicated. Null keys never match, so they can take any salt. The keys of ``left`` are counted
    first, so it should be materialized or cheap to compute.
    """
    hot_keys = find_hot_keys(left, key)
    if hot_keys is None:
        return left.join(right, key, how)
    salt = f"if({key} IS NULL, hash({spread_by}), {salt_expr(spread_by)})"
    salted_left = (
        left.join(hot_keys, key, "left").withColumn("salt", F.expr(salt)).drop("slices")
    )
    replicated_right = (
        right.join(hot_keys, key, "left")
        .withColumn("salt", F.expr(explode_salts_expr()))
        .drop("slices")
    )
    return salted_left.join(replicated_right, [key, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a typically small lookup table, using a broadcast join if it fits the threshold and a salted join otherwise.

    ``lookup`` is read twice, so it should be materialized or cheap to compute.
    """
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, spread_by, how)


def filter_by_keys(
    table: DataFrame, keys: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Filter ``table`` to the rows matching ``keys``, a single column of distinct values that is read more than once.

    Small key sets are pushed down to the scan and larger ones are broadcast if they fit, so a small run neither parses
    nor shuffles the rest of a large table. Pass ``spread_by`` if the key may be skewed.
    """
    (key,) = keys.columns
    key_values = [value for (value,) in keys.dropna().limit(LISTED_KEYS + 1).collect()]
    if len(key_values) <= LISTED_KEYS and len(
        repr(key_values)
    ) <= _get_broadcast_threshold(keys):
        return table.filter(is_in(key, key_values))
    return lookup_join(table, keys, key, spread_by or key, "left_semi").select(
        table.columns
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``table`` fits the threshold. The size check scans it, so it should be materialized."""
    return F.broadcast(table) if _fits_broadcast(table) else table


def _fits_broadcast(table: DataFrame) -> bool:
    return table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0] <= _get_broadcast_threshold(table)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
