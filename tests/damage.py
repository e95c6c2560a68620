"""Generate a copy of the input tables with synthetic corruption for the tests."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmwatch.sources.catalog import INPUT_SCHEMAS

# Invariants to preserve: non-null columns and duplicate-free tables. Log rows that share an ID are identical.
NON_NULL_COLUMNS = {
    "register_lines": {"file_path", "line_no", "line"},
    "company_enrichment": {"company_number", "fetched_at"},
    "officer_appointments": {"officer_id", "fetched_at"},
    "accounts_documents": {"company_number", "fetched_at"},
    "accounts_pdfs": {"company_number", "fetched_at"},
    "api_responses": {
        "response_id",
        "request_key",
        "endpoint",
        "attempt",
        "fetched_at",
    },
    "document_responses": {"response_id", "doc_url", "media_type", "fetched_at"},
    "model_calls": {"call_id", "model", "called_at"},
}
LOG_ID_COLUMNS = {
    "api_responses": "response_id",
    "document_responses": "response_id",
    "model_calls": "call_id",
}
TABLES_WITHOUT_DUPLICATES = NON_NULL_COLUMNS.keys() - LOG_ID_COLUMNS.keys()

JSON_COLUMNS = {
    "profile",
    "officers",
    "filing_history",
    "appointments",
    "body",
    "response",
}
SKEWED_COLUMNS = {
    "companynumber",
    "companyname",
    "company_number",
    "request_key",
    "doc_url",
    "fetched_at",
    "called_at",
}


def write_corrupted_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, injecting nulls, empty strings, malformed JSON, key skew, timestamp ties and duplicates."""
    rng = random.Random(7)
    for table_name in INPUT_SCHEMAS:
        if (source_dir / f"{table_name}.parquet").exists():
            table = pq.read_table(source_dir / f"{table_name}.parquet")
            rows = _corrupt_rows(table_name, table.to_pylist(), rng)
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema),
                target_dir / f"{table_name}.parquet",
            )


def _corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table_name in LOG_ID_COLUMNS:
        rows = list({row[LOG_ID_COLUMNS[table_name]]: row for row in rows}.values())
    hot_key_row = dict(rows[len(rows) // 3])
    for row in rows:
        for column, value in row.items():
            if column in JSON_COLUMNS and value:
                row[column] = _corrupt_json(value, rng)
            elif (
                column in SKEWED_COLUMNS
                and table_name not in TABLES_WITHOUT_DUPLICATES
                and rng.random() < 0.1
            ):
                row[column] = hot_key_row[column]
            elif (
                column not in NON_NULL_COLUMNS.get(table_name, ())
                and rng.random() < 0.03
            ):
                row[column] = rng.choice([None, ""]) if isinstance(value, str) else None
    if table_name not in TABLES_WITHOUT_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[7]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _corrupt_json(text: str, rng: random.Random) -> str:
    def mutate(value):
        if rng.random() < 0.012:
            return rng.choice([None, "x", "", [], {}, ["a", 1], {"k": "v"}])
        if isinstance(value, dict):
            return {
                key: mutate(child)
                for key, child in value.items()
                if rng.random() > 0.01
            }
        if isinstance(value, list):
            return [mutate(child) for child in value if rng.random() > 0.02]
        return value

    try:
        text = json.dumps(mutate(json.loads(text)), indent=rng.choice([None, 1]))
    except ValueError:
        return text
    malformed_variants = [
        text[: rng.randrange(len(text))],
        f"{text} x",
        f"[{text}]",
        text * 2,
    ]
    return rng.choice(malformed_variants) if rng.random() < 0.05 else text
