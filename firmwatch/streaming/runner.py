"""Helpers for starting streaming queries that write their micro-batches to the warehouse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmwatch.plans.book import TableCatalog
from firmwatch.session import checkpoint

# Without watermarks state grows unbounded, so keep it on disk in RocksDB rather than on the executor heap.
# Session settings take precedence over these defaults; a query copies the values when it starts.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. ``every`` is a processing-time interval such as "1 minute"; if unset, availableNow is used."""

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start(
    catalog: TableCatalog,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    trigger_config: TriggerConfig,
    stage_batches: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with the updated rows of each micro-batch.

    The query's checkpoint is stored in the warehouse under ``name``. With ``stage_batches``, each micro-batch is
    materialized first, so ``process_batch`` can read it repeatedly while state is updated only once. Streams that
    only filter their input can disable this, since rereading the files is cheaper than writing a copy.
    """

    def run_batch(batch: DataFrame, _batch_id: int) -> None:
        df = checkpoint(batch) if stage_batches else batch
        # Streaming disables AQE to keep state partitioning stable. The rest is plain batch work, so re-enable it.
        with _override_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            process_batch(df)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", catalog.warehouse.root.locate(f"streams/{name}"))
        .trigger(**trigger)
    )
    state_settings = {
        key: catalog.spark.conf.get(key, default)
        for key, default in _STATE_STORE_CONF.items()
    }
    with _override_conf(catalog.spark, state_settings):
        return writer.start()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
