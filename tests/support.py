"""Test data builders and assertion helpers. All companies, people and payloads in the tests are synthetic."""

import json
import math
import uuid
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmwatch.plans.book import TableCatalog
from firmwatch.policy import DISCLOSURE_EVIDENCE_COLUMNS
from firmwatch.queries.statements import build_statement
from firmwatch.sources.catalog import INPUT_SCHEMAS
from firmwatch.sources.exports import ExportStore

AS_OF = date(2026, 7, 21)

LINKS_SCHEMA = """
    officer_id STRING, linked_company_number STRING, linked_company_status STRING, appointed_on DATE,
    resigned_on DATE, officer_name STRING"""


def timestamp_at_minute(number: float) -> datetime:
    return datetime(2026, 7, 14, tzinfo=UTC) + timedelta(minutes=number)


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is DDL or an input table name; omitted fields are null."""
    arrow_schema = _arrow_schema(schema)
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by their non-float values with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_reference_statement(data_dir: Path, name: str) -> pa.Table:
    return run_sql(data_dir, build_statement(name))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and count the rows all stages read from files and checkpoints. No other job may run concurrently."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


class PipelineEnv:
    """Isolated landing, warehouse and export directories for a test."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.landing = root / "landing"
        self.warehouse = root / "warehouse"
        self.exports = ExportStore(spark, str(root / "exports"))

    def land(self, table_name: str, rows) -> None:
        """Append the rows to a landing table as one Parquet file."""
        table_dir = self.landing / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
        )
        # Write to a hidden file and rename it, so that a running stream never reads a partial file.
        pq.write_table(table, table_dir / "_landing")
        (table_dir / "_landing").rename(table_dir / f"{uuid.uuid4().hex}.parquet")

    def land_copy(self, source_dir: Path, *excluded_tables: str) -> None:
        for table_name in INPUT_SCHEMAS:
            if (
                table_name not in excluded_tables
                and (source_dir / f"{table_name}.parquet").exists()
            ):
                self.land(
                    table_name, pq.read_table(source_dir / f"{table_name}.parquet")
                )

    def book(self, as_of: date = AS_OF) -> TableCatalog:
        """Return a fresh table catalog, as a restarted job would create."""
        return TableCatalog(self.spark, str(self.landing), str(self.warehouse), as_of)


def make_raw_company(number: str | None, **columns) -> dict:
    return {
        "companynumber": number,
        "companyname": f"FIRM {number}",
        "companystatus": "Active",
        **columns,
    }


def make_officer_appointment(
    officer_id: str | None, role: str | None = "director", **fields
) -> dict:
    links = {"officer": {"appointments": f"/officers/{officer_id or ''}/appointments"}}
    return {
        "name": f"PERSON {officer_id}",
        "officer_role": role,
        "links": links,
        **fields,
    }


def make_filing(filing_date: str | None, doc_url: str | None, **fields) -> dict:
    return {
        "date": filing_date,
        "category": "accounts",
        "links": {"document_metadata": doc_url},
        **fields,
    }


def make_enrichment_row(
    number: str, profile: dict | None = None, posts=(), filings=(), at: float = 0
) -> dict:
    return {
        "company_number": number,
        "profile": json.dumps(profile),
        "officers": json.dumps({"items": list(posts)}),
        "filing_history": json.dumps({"items": list(filings)}),
        "fetched_at": timestamp_at_minute(at),
    }


def make_appointments_page(
    company_numbers, total_results=None, status: str = "active"
) -> dict:
    items = [
        {"appointed_to": {"company_number": str(number), "company_status": status}}
        for number in company_numbers
    ]
    return {"total_results": total_results, "items": items}


def make_officer_history(officer_id: str, insolvent_count: int) -> dict:
    company_numbers = [f"{officer_id}-{index}" for index in range(insolvent_count)]
    return {
        "officer_id": officer_id,
        "officer_name": f"PERSON {officer_id}",
        "appointments": json.dumps(
            make_appointments_page(company_numbers, insolvent_count, "liquidation")
        ),
        "fetched_at": timestamp_at_minute(0),
    }


def make_api_response(
    number: int,
    request_key: str,
    endpoint: str,
    body=None,
    status=200,
    start=None,
    at=None,
) -> dict:
    return {
        "response_id": number,
        "request_key": request_key,
        "endpoint": endpoint,
        "start_index": start,
        "attempt": 1,
        "status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": timestamp_at_minute(number if at is None else at),
    }


def make_model_reply(present=False, evidence="", **fields) -> str:
    return json.dumps(
        {
            **dict.fromkeys(
                DISCLOSURE_EVIDENCE_COLUMNS, {"present": present, "evidence": evidence}
            ),
            **fields,
        }
    )


def make_model_call(number: int, company_number: str, response: str | None) -> dict:
    return {
        "call_id": number,
        "company_number": company_number,
        "query_type": "extraction",
        "model": "stub",
        "response": response,
        "called_at": timestamp_at_minute(number),
    }


def make_pdf(*pages: bytes, dictionary: bytes = b"") -> bytes:
    """Build a minimal PDF from the given content streams."""
    objects = (
        b"1 0 obj\n<<%b>>\nstream\n%b\nendstream\nendobj\n" % (dictionary, page)
        for page in pages
    )
    return b"%PDF-1.4\n" + b"".join(objects) + b"%%EOF\n"


def make_pdf_with_text(text: str) -> bytes:
    """Build a minimal PDF containing ``text``."""
    return make_pdf(b"BT (%b) Tj ET" % text.encode())
