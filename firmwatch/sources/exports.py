"""CSV exports of warehouse tables for dashboards."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmwatch.policy import RULES
from firmwatch.session import run_concurrently
from firmwatch.sources.folders import HadoopPath, VersionedDataset

_FLAG_COLUMNS = ", ".join(
    f"{rule.report_column} INT" for rule in RULES if rule.published
)

EXPORT_SCHEMAS = {
    "company_risk": f"""
        company_number STRING, company_name STRING, company_status STRING, company_type STRING,
        post_town STRING, date_of_creation DATE, sic_description STRING, risk_score INT, risk_tier STRING,
        is_enriched BOOLEAN, is_ai_extracted BOOLEAN, {_FLAG_COLUMNS}""",
    "flags_long": """
        company_number STRING, company_name STRING, risk_tier STRING, flag_name STRING, flag_severity STRING""",
    "director_risk": """
        director STRING, total_companies BIGINT, insolvent_companies BIGINT, dissolved_companies BIGINT,
        classification STRING""",
}

# Escape quotes by doubling them rather than with backslashes, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The only file with a fixed name. Dashboards read it to locate the current release.
MANIFEST_FILE = "current.csv"

# Multiline CSV files are not splittable on read, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000


def export_csv(frame: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers to a new directory. Nulls and empty strings both become empty fields."""
    frame.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).csv(
        path, quoteAll=True, **_CSV_OPTIONS
    )


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exported CSV files and cast them to ``schema``. Values that fail the cast become null."""
    fields = StructType.fromDDL(schema).fields
    string_schema = ", ".join(f"{field.name} STRING" for field in fields)
    raw_df = spark.read.csv(path, string_schema, multiLine=True, **_CSV_OPTIONS)
    return raw_df.selectExpr(
        *(
            f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
    )


class ExportStore:
    """Versioned report releases, stored as ``releases/<version>/<table>``. The latest committed one is current.

    The ``current.csv`` manifest in the root lists the ``table`` and relative ``file`` path of each CSV file in that
    release. Rewriting the manifest switches all tables at once, without removing files from in-flight readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._root = HadoopPath(spark, folder)
        self._releases = VersionedDataset(self._root, "releases")

    def publish(self, tables: Mapping[str, DataFrame]) -> str:
        """Write a new release that supersedes the previous one, and return its path."""
        version = self._releases.unused("csv")
        folder = self._releases.locate(version)
        run_concurrently(
            self.spark,
            [
                partial(export_csv, df, f"{folder}/{name}")
                for name, df in tables.items()
            ],
        )
        self._releases.commit(version)

        lines = ["table,file\n"]
        for name in tables:
            table_dir = f"releases/{version}/{name}"
            lines += (
                f"{name},{table_dir}/{part}\n"
                for part in sorted(self._root.entries(table_dir))
                if part.endswith(".csv")
            )
        self._root.write_text(MANIFEST_FILE, "".join(lines))
        return folder

    def read(self, name: str) -> DataFrame:
        return read_export(
            self.spark, f"{self._releases.latest()}/{name}", EXPORT_SCHEMAS[name]
        )

    def superseded(self) -> list[str]:
        """Return the paths of older releases, for cleanup by an external retention policy."""
        current_version = next(self._releases.committed(), None)
        return self._releases.before(current_version) if current_version else []
