"""Test that streaming jobs match the reference results regardless of order, duplicates, batching and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from firmwatch.streaming import enrichment, tracking, usage
from firmwatch.streaming.runner import TriggerConfig
from tests.support import (
    AS_OF,
    PipelineEnv,
    assert_same_rows,
    make_model_call,
    make_enrichment_row,
    make_officer_history,
    make_officer_appointment,
    make_raw_company,
    make_api_response,
    collect_sorted_rows,
    count_scanned_rows,
    run_reference_statement,
)

# Reference statement name -> (source log table, streaming job, result reader).
STREAMS = {
    "stream_rescore": (
        "api_responses",
        enrichment.maintain_scores,
        enrichment.get_changed_scores,
    ),
    "stream_enrichment_upsert": (
        "api_responses",
        enrichment.maintain_enrichment,
        lambda catalog: catalog["company_enrichment"],
    ),
    "stream_history_progress": (
        "api_responses",
        tracking.track_history_progress,
        lambda catalog: catalog["history_progress"],
    ),
    "stream_status_alerts": (
        "api_responses",
        tracking.track_status_changes,
        tracking.get_current_alerts,
    ),
    "stream_api_rate_windows": (
        "api_responses",
        usage.monitor_api_rate,
        lambda catalog: catalog["api_rate_windows"],
    ),
    "stream_inference_spend": (
        "model_calls",
        usage.monitor_inference_spend,
        lambda catalog: catalog["inference_spend"],
    ),
}


def run_stream_with_faults(site, folder, name):
    """Stream the log out of order in three overlapping files, simulating a crash after the second batch's writes."""
    log_name, start_stream, read_result = STREAMS[name]
    site.land_copy(folder, log_name)
    log = pq.read_table(folder / f"{log_name}.parquet")
    log, chunk_size = (
        log.take(random.Random(6).sample(range(len(log)), len(log))),
        len(log) // 3,
    )

    site.land(log_name, log[: chunk_size + 20])
    site.land(log_name, log[chunk_size : 2 * chunk_size + 20])
    start_stream(site.book(), TriggerConfig(files_per_batch=1)).awaitTermination()
    (last_commit,) = site.warehouse.glob("streams/*/commits/1")
    for commit_file in (last_commit, last_commit.with_name(".1.crc")):
        commit_file.unlink()

    site.land(log_name, log[2 * chunk_size :])
    start_stream(site.book()).awaitTermination()
    return read_result(site.book()).toArrow()


@pytest.fixture(scope="module")
def rough_runs(spark, data_root, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=3) as pool:
        return {
            name: pool.submit(
                run_stream_with_faults,
                PipelineEnv(spark.newSession(), tmp_path_factory.mktemp(name)),
                data_root / "sf0.01",
                name,
            )
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_under_fault_injection(name, rough_runs, data_root):
    assert_same_rows(
        rough_runs[name].result(), run_reference_statement(data_root / "sf0.01", name)
    )


def test_late_arriving_profile_corrects_earlier_alerts(site):
    def ingest_statuses(*status_updates):
        site.land(
            "api_responses",
            [
                make_api_response(
                    response_id, "1", "profile", {"company_status": status}
                )
                for response_id, status in status_updates
            ],
        )
        tracking.track_status_changes(site.book()).awaitTermination()
        return collect_sorted_rows(
            tracking.get_current_alerts(site.book()),
            "response_id",
            "old_status",
            "new_status",
            "is_distress",
        )

    site.land(
        "company_enrichment",
        [make_enrichment_row("1", {"company_status": "active"}, at=1)],
    )
    assert ingest_statuses((1, "dissolved"), (5, "liquidation")) == [
        (5, "active", "liquidation", True)
    ]
    assert ingest_statuses((3, "liquidation")) == [(3, "active", "liquidation", True)]


def test_reverted_score_is_excluded_from_changed_scores(site):
    def rescore(*responses):
        site.land("api_responses", responses)
        enrichment.maintain_scores(site.book()).awaitTermination()
        return collect_sorted_rows(enrichment.get_changed_scores(site.book()))

    site.land("companies_raw", [make_raw_company("1")])
    distressed_profile = {
        "company_status": "active-proposal-to-strike-off",
        "has_insolvency_history": True,
    }
    initial_responses = [
        make_api_response(1, "1", "profile", distressed_profile),
        make_api_response(8, "1", "officers", "{}"),
        make_api_response(9, "1", "filing_history", status=404),
    ]
    assert rescore(*initial_responses) == [("1", 0, 6, "None", "High", True)]
    assert (
        rescore(
            make_api_response(2, "1", "profile", "{}"),
            make_api_response(3, "1", "profile", status=500),
        )
        == []
    )


def test_restart_with_new_as_of_date_and_tables_leaves_scores_unchanged(site):
    def refetch_and_rescore(first_response_id, as_of):
        bodies = {
            "profile": {},
            "officers": {"items": [make_officer_appointment("a")]},
            "filing_history": {},
        }
        site.land(
            "api_responses",
            [
                make_api_response(response_id, "1", *endpoint_and_body)
                for response_id, endpoint_and_body in enumerate(
                    bodies.items(), first_response_id
                )
            ],
        )
        enrichment.maintain_scores(site.book(as_of)).awaitTermination()
        return collect_sorted_rows(
            site.book()["rescored_companies"], "old_score", "new_score"
        )

    site.land(
        "companies_raw",
        [
            make_raw_company(
                "1", accounts_nextduedate=f"{AS_OF + timedelta(days=3):%d/%m/%Y}"
            )
        ],
    )
    assert refetch_and_rescore(1, AS_OF) == [(0, 0)]
    site.land("officer_appointments", [make_officer_history("a", 12)])
    assert refetch_and_rescore(4, AS_OF + timedelta(days=7)) == [(0, 0)]
    assert not list(site.warehouse.glob("streams/*/state"))


def test_single_key_batch_avoids_full_scan_across_compaction_and_restarts(site):
    def run_stream():
        enrichment.maintain_enrichment(
            site.book(), TriggerConfig(files_per_batch=1)
        ).awaitTermination()

    company_count = 400_000
    site.spark.range(3 * company_count, numPartitions=1).selectExpr(
        "-1 - id AS response_id",
        "lpad(string(id div 3), 8, '0') AS request_key",
        "array('profile', 'officers', 'filing_history')[id % 3] AS endpoint",
        "404 AS status",
        "TIMESTAMP'2026-01-01' AS fetched_at",
    ).write.parquet(str(site.landing / "api_responses.parquet"))
    run_stream()
    for i in range(19):
        site.land(
            "api_responses",
            [make_api_response(i, f"{i % 10:08}", "profile", {"batch": i})],
        )
    run_stream()
    site.land(
        "api_responses", [make_api_response(19, "00000009", "profile", {"batch": 19})]
    )
    assert count_scanned_rows(site.spark, run_stream) < 3 * company_count / 4

    catalog = site.book()
    updated_rows = collect_sorted_rows(
        catalog["company_enrichment"].filter("profile <> 'null'"),
        "company_number",
        "profile",
    )
    assert updated_rows == [(f"{i:08}", f'{{"batch": {10 + i}}}') for i in range(10)]
    assert catalog["company_enrichment"].count() == company_count
    assert catalog.warehouse.superseded() and not any(
        path.endswith("full") for path in catalog.warehouse.superseded()
    )


def test_running_stream_processes_new_files_and_preserves_session_conf(site):
    original_conf = site.spark.conf.getAll
    site.land("model_calls", [make_model_call(1, "1", None)])
    query = usage.monitor_inference_spend(
        site.book(), TriggerConfig(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        site.land(
            "model_calls",
            [make_model_call(1, "1", None), make_model_call(2, "1", None)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(site.book()["inference_spend"], "calls") == [(2,)]
    assert site.spark.conf.getAll == original_conf
