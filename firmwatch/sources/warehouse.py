"""Versioned Parquet tables with atomic overwrites, appends and upserts."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmwatch.operators.merge import deduplicate_by_max, upsert
from firmwatch.session import run_concurrently
from firmwatch.sources.buckets import (
    NUM_BUCKETS_CONF_KEY,
    read_bucketed,
    write_bucketed,
)
from firmwatch.sources.catalog import (
    BUCKETED_TABLES,
    PRIMARY_KEYS,
    LAYER_BY_TABLE,
    LOOKUP_KEYS,
)
from firmwatch.sources.folders import HadoopPath, JointCommit, VersionedDataset

FULL, APPEND, UPSERT = "full", "append", "upsert"

# Deltas (appends and upserts) are merged on read. Once more than this many are active, the newest are compacted.
MAX_CHANGES = 16

# Compaction includes an older version only if it is at most this many times the total size of all newer ones.
_MERGE_RATIO = 3

# Metadata tags encoded in a version name, between its number and its kind.
_BUCKETS_PATTERN = re.compile(r"\.(\d+)-buckets\.\w+$")
_ORIGIN_PATTERN = re.compile(r"\.from-(\w+)\.")
_COVERS_PATTERN = re.compile(r"\.covers-(\d+)\.")

TableValidator = Callable[[str, DataFrame], None]


class Warehouse:
    """Tables stored under one root directory, as ``<layer>/<table>/<version>``.

    A table consists of its latest full version plus the appends and upserts committed since, so an incremental
    run writes only the changed rows. This class never deletes data; see :meth:`superseded`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, root)
        self._written_schemas: dict[str, StructType] = {}

    def has(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def latest_version(self, name: str) -> str | None:
        """Return the latest committed version name, which changes on every write, or None if there is none."""
        return (
            next(self._versions(name).committed(), None)
            if name in LAYER_BY_TABLE
            else None
        )

    def origin(self, name: str) -> str | None:
        """Return the origin tag recorded by :meth:`write_tables`, or None if the latest version has none."""
        origin_match = _ORIGIN_PATTERN.search(self.latest_version(name) or "")
        return origin_match[1] if origin_match else None

    def read_table(self, name: str) -> DataFrame:
        """Read the current snapshot of the table. Later writes don't affect the returned DataFrame."""
        active_versions = self._in_force(name)
        if not active_versions:
            raise FileNotFoundError(
                f"table {name} has not been written under {self.root.path}"
            )
        return self._read(name, active_versions)

    def write_table(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table."""
        self._write(name, rows, FULL)

    def write_tables(
        self,
        tables: Mapping[str, DataFrame],
        check: TableValidator | None = None,
        origins: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite several tables atomically, committing only after all of them are staged.

        ``check`` is called with each table's name and staged rows, and can abort the whole commit by raising.
        ``origins`` maps table names to the tags that :meth:`origin` returns.
        """
        joint_commit = JointCommit(self.root)
        tags = {name: [f"from-{origin}"] for name, origin in (origins or {}).items()}
        staging_actions = [
            partial(
                self._stage,
                name,
                rows,
                FULL,
                [*tags.get(name, ()), joint_commit.tag],
                check,
            )
            for name, rows in tables.items()
        ]
        if run_concurrently(self.spark, staging_actions):
            joint_commit.commit()

    def append_rows(self, name: str, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Their keys must not already exist. ``rows`` is read once."""
        self._change(name, rows, APPEND)

    def upsert_rows(self, name: str, rows: DataFrame) -> None:
        """Upsert whole rows, creating the table if needed. ``rows`` must be unique by key and is read once."""
        # Rebalance so that a small update doesn't write one tiny file per partition.
        self._change(name, rows.hint("rebalance"), UPSERT)

    def superseded(self) -> list[str]:
        """Return the paths of versions that are no longer used, for cleanup by an external retention policy."""
        unused_paths = []
        for name in filter(self.has, LAYER_BY_TABLE):
            dataset, active_versions = self._versions(name), self._in_force(name)
            unused_paths += [
                path
                for path in dataset.before(active_versions[-1])
                if path not in map(dataset.locate, active_versions)
            ]
        return unused_paths

    def _versions(self, name: str) -> VersionedDataset:
        return VersionedDataset(self.root, f"{LAYER_BY_TABLE[name]}/{name}")

    def _in_force(self, name: str) -> list[str]:
        """Return the latest full version and later deltas, oldest first, skipping any replaced by compaction."""
        active_versions: list[str] = []
        for version in self._versions(name).committed():
            if not active_versions or version < _get_first_covered_version(
                active_versions[0]
            ):
                active_versions.insert(0, version)
            if version.endswith(FULL):
                return active_versions
        return []

    def _read(self, name: str, versions: list[str]) -> DataFrame:
        paths = list(map(self._versions(name).locate, versions))
        first_upsert = next(
            (
                index
                for index, path in enumerate(paths)
                if index and path.endswith(UPSERT)
            ),
            len(paths),
        )
        base_paths = paths[:first_upsert]
        delta_paths = paths[first_upsert:]
        if not delta_paths:
            return self._scan(base_paths)
        updates = self._scan(delta_paths)
        if len(delta_paths) > 1:
            versioned_updates = updates.selectExpr(
                "*", "_metadata.file_path AS version"
            )
            updates = deduplicate_by_max(
                versioned_updates, PRIMARY_KEYS[name], ["version"]
            ).drop("version")
        return upsert(self._scan(base_paths), updates, PRIMARY_KEYS[name])

    def _change(self, name: str, rows: DataFrame, kind: str) -> None:
        active_versions = self._in_force(name)
        if name in LOOKUP_KEYS:
            rows = rows.sortWithinPartitions(LOOKUP_KEYS[name])
        self._write(name, rows, kind if active_versions else FULL)
        if len(active_versions) > MAX_CHANGES:
            self._merge_newest(name)

    def _merge_newest(self, name: str) -> None:
        """Compact the newest versions into one. A large version is skipped until newer ones reach a comparable size."""
        active_versions = self._in_force(name)
        sizes = list(map(self._versions(name).size, active_versions))
        start_index = len(active_versions) - 2
        while start_index and sizes[start_index - 1] <= _MERGE_RATIO * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        versions_to_compact = active_versions[start_index:]
        rows = self._read(name, versions_to_compact)
        rows = (
            rows.orderBy(LOOKUP_KEYS[name])
            if name in LOOKUP_KEYS
            else rows.hint("rebalance")
        )
        kind = (
            UPSERT
            if any(version.endswith(UPSERT) for version in versions_to_compact)
            else APPEND
        )
        self._write(
            name,
            rows,
            kind if start_index else FULL,
            [f"covers-{_get_first_covered_version(versions_to_compact[0])}"],
        )

    def _write(
        self, name: str, rows: DataFrame, kind: str, tags: Sequence[str] = ()
    ) -> None:
        self._versions(name).commit(self._stage(name, rows, kind, tags))

    def _stage(
        self,
        name: str,
        rows: DataFrame,
        kind: str,
        tags: Sequence[str],
        check: TableValidator | None = None,
    ) -> str:
        num_buckets = (
            int(self.spark.conf.get(NUM_BUCKETS_CONF_KEY, "0"))
            if name in BUCKETED_TABLES
            else 0
        )
        dataset = self._versions(name)
        version = dataset.unused(
            ".".join([*tags, f"{num_buckets}-buckets.{kind}" if num_buckets else kind])
        )
        path = dataset.locate(version)
        if num_buckets:
            write_bucketed(rows, path, num_buckets)
        else:
            rows.write.parquet(path)
        self._written_schemas[path] = rows.schema
        if check:
            check(name, self._scan([path]))
        return version

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = (
            self._written_schemas.get(paths[0])
            or self.spark.read.parquet(paths[0]).schema
        )
        buckets_match = _BUCKETS_PATTERN.search(paths[0])
        if buckets_match and len(paths) == 1:
            return read_bucketed(self.spark, paths[0], schema, int(buckets_match[1]))
        return self.spark.read.schema(schema).parquet(*paths)


def _get_first_covered_version(version: str) -> str:
    """Return the number of the oldest version compacted into ``version``, or its own number if there is none."""
    covers_match = _COVERS_PATTERN.search(version)
    return covers_match[1] if covers_match else version.partition(".")[0]
