"""Read and write Parquet tables bucketed by company number, so joins and aggregations on it avoid a shuffle.

Spark keeps bucketing metadata only in its catalog. Each call temporarily registers the directory as an
external table; dropping that table does not delete the data files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmwatch.functions.sql import sql_literal

# The number of buckets for newly written tables. Unset or 0 writes plain Parquet.
NUM_BUCKETS_CONF_KEY = "spark.firmwatch.buckets"

BUCKET_KEY = "company_number"


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one sorted file per bucket to a new directory."""
    writer = (
        df.repartition(num_buckets, BUCKET_KEY)
        .write.bucketBy(num_buckets, BUCKET_KEY)
        .sortBy(BUCKET_KEY)
    )
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed`, exposing its bucketing to the query planner."""
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {num_buckets} BUCKETS
                LOCATION {sql_literal(path)}"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"firmwatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
