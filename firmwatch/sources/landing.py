"""Batch and streaming readers for the landing zone, where fetchers and analysts deliver input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmwatch.operators.register_files import normalize_headers
from firmwatch.sources.catalog import INPUT_SCHEMAS
from firmwatch.sources.folders import HadoopPath

FORMATS = ("parquet", "json", "csv")


class LandingZone:
    """Read-only input tables, each a file or directory named ``<table>.parquet``, ``.json`` or ``.csv``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = HadoopPath(spark, folder)

    def has(self, name: str) -> bool:
        return name in INPUT_SCHEMAS and self._format_of(name) is not None

    def state(self, name: str) -> tuple | None:
        """Return a fingerprint that changes when files are added or replaced, or None if the table is missing."""
        entry = f"{name}.{self._format_of(name)}"
        if not self._folder.has(entry):
            return None
        return (
            self._folder.size(entry),
            self._folder.modified(entry),
            sorted(self._folder.entries(entry)),
        )

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        file_format = self._format_of(name)
        if file_format is None:
            raise self._missing(name)
        schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        path = self._folder.locate(f"{name}.{file_format}")
        if file_format == "csv":
            return self._read_csv(path, schema)
        return _select_declared_columns(
            self.spark.read.load(path, file_format, schema), schema
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet or JSON table as a file stream."""
        file_format = self._format_of(name)
        if file_format in (None, "csv"):
            raise self._missing(name)
        entry = f"{name}.{file_format}"
        schema = StructType.fromDDL(INPUT_SCHEMAS[name])
        reader = self.spark.readStream.format(file_format).schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob, so wrap a single file in a glob that matches only that file.
        path = self._folder.locate(
            entry if self._folder.has_folder(entry) else f"{{{entry}}}"
        )
        return _select_declared_columns(reader.load(path), schema)

    def _format_of(self, name: str) -> str | None:
        return next(
            (suffix for suffix in FORMATS if self._folder.has(f"{name}.{suffix}")), None
        )

    def _missing(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(f"no readable table {name} in {self._folder.path}")

    def _read_csv(self, path: str, schema: StructType) -> DataFrame:
        """Read a CSV table by normalized header, since hand-maintained files vary in column order and spelling."""
        raw_df = normalize_headers(
            self.spark.read.csv(
                path, header=True, escape='"', multiLine=True, enforceSchema=False
            )
        )
        columns = {
            name: F.col(name) if name in raw_df.columns else F.lit(None)
            for name in schema.names
        }
        return raw_df.select(
            *(
                columns[field.name].try_cast(field.dataType).alias(field.name)
                for field in schema
            )
        )


def _select_declared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in schema order, since partition discovery can add or reorder columns."""
    return df if df.columns == schema.names else df.select(schema.names)
