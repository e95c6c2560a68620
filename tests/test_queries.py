"""Check that every predefined query with a reference SQL statement returns the same result as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from firmwatch.queries import (
    accounts,
    ingestion,
    modelling,
    monitoring,
    network,
    quality,
    reporting,
)
from firmwatch.queries.statements import list_statement_files
from tests.damage import write_corrupted_copy
from tests.support import assert_same_rows, run_reference_statement

QUERIES = {
    name: query
    for module in (
        ingestion,
        modelling,
        network,
        accounts,
        reporting,
        quality,
        monitoring,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in list_statement_files()
}

INPUT_LEVEL_QUERIES = (
    "clean_companies",
    "flatten_profiles",
    "flatten_officers",
    "flatten_filings",
    "flatten_appointments",
    "triage_responses",
    "enrichment_upsert",
    "stitch_pages",
    "choose_document_format",
    "parse_extractions",
    "extraction_flag_rates",
    "inference_cost",
    "result_set_diff",
    "key_violations",
    "flag_evidence_trail",
    "stream_history_progress",
)

# Together, these queries cover every salted join and the distributed ranking.
SALTED = (
    "register_bulk_load",
    "pending_documents",
    "company_enrichment_run",
    "officer_history_run",
    "accounts_pdf_run",
    "watchlist",
    "threshold_sweep",
    "stream_status_alerts",
)

# Each case is (query name, Spark session fixture, input dataset: clean or corrupted).
CASES = [
    *((name, "spark", "clean") for name in QUERIES),
    *((name, "spark", "damaged") for name in INPUT_LEVEL_QUERIES),
    *((name, "strained", "damaged") for name in SALTED),
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    corrupted_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(data_root / "sf0.01", corrupted_dir)
    return {"clean": data_root / "sf0.01", "damaged": corrupted_dir}


@pytest.fixture(scope="module")
def results(request, spark, strained, folders):
    """Yield a future per selected case. Cases run concurrently because a single query leaves most cores idle."""
    sessions = {"spark": spark, "strained": strained}
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, session_name, dataset):
        return QUERIES[name](sessions[session_name], str(folders[dataset])).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(case, results, folders):
    name, _, dataset = case
    expected = run_reference_statement(folders[dataset], name)
    actual = results[case].result()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0
    assert_same_rows(actual, expected)
