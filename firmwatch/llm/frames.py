"""DataFrame helpers shared by the operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmwatch.llm.arrays import SLICE_BYTES, slice_texts
from firmwatch.session import checkpoint

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(col_name).cast("string")), F.lit("")
    ).alias(col_name)


def row_key() -> Column:
    """Build a join key that distinguishes documents with a null or duplicate ``doc_id``; exact duplicates share it."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def with_text_fields(
    df: DataFrame,
    compute_fn: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
    text_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``compute_fn`` to the text, replacing columns with the same names.

    Only the text column is serialized to Python. ``compute_fn`` receives batches of about ``slice_bytes``, and a
    text is never split across batches.
    """
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def text_fields(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_fn(texts[span]) for span in slice_texts(texts, slice_bytes)]
        )

    # Unlike a projection, a generator is not inlined into downstream filters, so the UDF evaluates each text once.
    return df.drop(*schema.names).select(
        "*", F.inline(F.array(text_fields(sanitize_text(text_col))))
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark delete its upstream shuffle files immediately.

    A checkpointed aggregate also feeds the next join directly from a shuffle, which lets adaptive query execution
    (AQE) split that join's skewed partitions.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return checkpoint(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
