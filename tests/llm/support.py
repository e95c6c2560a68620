"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key document score size copies rank draw bin label n_words n_tokens n_bytes part tile band bucket node parent
    signature digest kept grade severity prints words shingles hash at scale start end host address lines position"""


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows, plus extra columns with conflicting names."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(n_words)
    )


def read_table_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_sorted_rows`` (nulls first)."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
