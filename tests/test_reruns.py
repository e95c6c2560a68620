"""Tests for rerunning jobs on a populated warehouse. All responses and accounts text here are synthetic."""

import csv
import hashlib
import itertools
from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pytest
from pyspark import TaskContext

from firmwatch.operators.evaluation import extraction_metrics
from firmwatch.operators.inference import DocumentModel
from firmwatch.plans import build, ingest, pending, publish, purge, reading, rotation
from firmwatch.queries import accounts
from firmwatch.queries.settings import create_book
from tests.support import (
    AS_OF,
    make_model_call,
    make_enrichment_row,
    make_officer_history,
    timestamp_at_minute,
    make_appointments_page,
    make_pdf,
    make_officer_appointment,
    make_raw_company,
    make_model_reply,
    make_api_response,
    collect_sorted_rows,
    count_scanned_rows,
    make_pdf_with_text,
)

WARNING_TEXT = "There is a material uncertainty about going concern."
ROUTINE_TEXT = "The accounts use the going concern basis."


def make_company_responses(
    first_response_id: int, company_number: str, *officers: dict
) -> list[dict]:
    bodies = {
        "profile": {},
        "officers": {"items": list(officers)},
        "filing_history": {},
    }
    return [
        make_api_response(response_id, company_number, *request)
        for response_id, request in enumerate(bodies.items(), first_response_id)
    ]


def make_pdf_row(
    company_number: str, content: bytes | None, fetched_minute: float = 5
) -> dict:
    return {
        "company_number": company_number,
        "pdf_bytes": content,
        "fetched_at": timestamp_at_minute(fetched_minute),
    }


def make_logging_model(log_path) -> DocumentModel:
    """Return a stub model that appends each input document to `log_path` and echoes it back as evidence."""
    template = make_model_reply(True, "QUOTE")

    def predict(content):
        with log_path.open("ab") as log_file:
            log_file.write(content)
        return template.replace("QUOTE", content.decode())

    return DocumentModel("stub", lambda: predict)


@pytest.fixture
def enriched_after_silver(site):
    site.land("companies_raw", [make_raw_company("old"), make_raw_company("new")])
    site.land("sample_targets", [("old",), ("new",)])
    site.land("company_enrichment", [make_enrichment_row("old")])
    site.land("officer_appointments", [make_officer_history("risky", 12)])
    site.land(
        "api_responses",
        make_company_responses(
            1,
            "new",
            make_officer_appointment("risky"),
            make_officer_appointment("unknown"),
        ),
    )
    for job in (
        build.build_silver,
        build.build_network_risk,
        build.build_risk_fact,
        ingest.enrich_companies,
    ):
        job(site.book())
    return site


def test_jobs_include_companies_enriched_since_last_build(enriched_after_silver):
    site = enriched_after_silver
    assert collect_sorted_rows(
        pending.get_officer_targets(site.book()), "officer_id"
    ) == [("unknown",)]
    assert collect_sorted_rows(
        site.book()["fact_risk_flag"], "company_number", "risk_score"
    ) == [("new", 3), ("old", 0)]
    assert site.book().is_stored("director_network_risk") and not site.book().is_stored(
        "officers"
    )
    purge.purge_stale_rows(site.book())
    assert collect_sorted_rows(site.book()["purged_rows"]) == []
    assert collect_sorted_rows(site.book()["officer_appointments"], "officer_id") == [
        ("risky",)
    ]


def test_stored_table_is_invalidated_by_new_as_of_date_or_landed_files(site):
    site.land(
        "companies_raw",
        [make_raw_company("1", accounts_nextduedate=f"{AS_OF:%d/%m/%Y}")],
    )
    build.build_silver(site.book())
    assert site.book().is_stored("companies")
    assert collect_sorted_rows(
        site.book(AS_OF + timedelta(days=1))["companies"], "accounts_overdue"
    ) == [(True,)]
    site.land("companies_raw", [make_raw_company("2")])
    assert collect_sorted_rows(site.book()["companies"], "company_number") == [
        ("1",),
        ("2",),
    ]


def test_older_logged_response_never_overwrites_newer_response(site):
    site.land("accounts_pdfs", [make_pdf_row("1", b"a")])
    site.land("model_calls", [make_model_call(-(10**6), "1", make_model_reply(False))])
    reading.ask_model(site.book(), make_logging_model(site.root / "asked"))
    reading.extract_flags(site.book(), model_name="stub")
    reading.extract_flags(site.book())
    assert collect_sorted_rows(
        site.book()["extracted_flags"], "going_concern", "going_concern_ev"
    ) == [(True, "a")]


def test_interrupted_run_resumes_and_refresh_reprocesses_all_documents(site):
    def interrupt_after_first_commit(model, **kwargs):
        book = site.book()
        append_fns = [book.append, mock.Mock(side_effect=InterruptedError)]
        book.append = lambda *args: append_fns.pop(0)(*args)
        with pytest.raises(InterruptedError):
            reading.ask_model(book, model, commits=3, **kwargs)

    log_path = site.root / "asked"
    letters = b"abcdefghijkl"
    model = make_logging_model(log_path)
    site.land(
        "accounts_pdfs",
        [make_pdf_row(chr(letter), bytes([letter])) for letter in letters],
    )
    interrupt_after_first_commit(model)
    assert 0 < len(log_path.read_bytes()) < len(letters)
    reading.ask_model(site.book(), model)
    assert bytes(sorted(log_path.read_bytes())) == letters

    v2_prompt_model = replace(model, prompt_version="v2")
    reading.ask_model(site.book(), v2_prompt_model)
    interrupt_after_first_commit(v2_prompt_model, refresh=True)
    reading.ask_model(site.book(), v2_prompt_model, refresh=True)
    assert sorted(log_path.read_bytes()) == sorted(2 * letters)
    assert collect_sorted_rows(
        reading.get_latest_model_responses(site.book(), "stub")
        .select("prompt_version")
        .distinct()
    ) == [("v2",)]


def test_scanned_row_count_is_independent_of_commit_count(site):
    def measure_scanned_rows(num_commits):
        model = DocumentModel(f"in {num_commits}", lambda: bytes.decode)
        return count_scanned_rows(
            site.spark,
            lambda: reading.ask_model(site.book(), model, commits=num_commits),
        )

    site.land("accounts_pdfs", [make_pdf_row(str(i), b"x") for i in range(200)])
    assert measure_scanned_rows(2) == measure_scanned_rows(6)


def count_commits_for_seven_slices(site) -> int:
    keys = sorted(map(str, range(35)))
    site.land("accounts_pdfs", [make_pdf_row(key, key.encode()) for key in keys])
    book = site.book()
    book.append = mock.Mock(wraps=book.append)
    with mock.patch.object(reading, "DOCUMENTS_PER_COMMIT", 5):
        reading.ask_model(book, DocumentModel("echo", lambda: bytes.decode))
    assert collect_sorted_rows(
        book["model_answers"], "company_number", "response"
    ) == list(zip(keys, keys))
    return book.append.call_count


def test_fast_model_batches_multiple_slices_per_commit(site):
    assert count_commits_for_seven_slices(site) == 3


def test_slow_model_commits_after_every_slice(site):
    with mock.patch.object(
        reading,
        "monotonic",
        side_effect=itertools.count(step=reading.TARGET_SECONDS_PER_COMMIT),
    ):
        assert count_commits_for_seven_slices(site) == 7


def test_inference_uses_all_cores_with_single_input_file(site):
    num_cores = site.spark.sparkContext.defaultParallelism
    site.land(
        "accounts_pdfs", [make_pdf_row(str(i), b"x") for i in range(40 * num_cores)]
    )
    model = DocumentModel(
        "task", lambda: lambda _: str(TaskContext.get().partitionId())
    )
    reading.ask_model(site.book(), model, commits=2)
    assert (
        site.book()["model_answers"].select("response").distinct().count() == num_cores
    )


def test_pdf_extraction_returns_warning_or_error_instead_of_false_negative(site):
    kerned_text = b"-278".join(
        b"(%b)12(%b)" % (word[:2], word[2:]) for word in WARNING_TEXT.encode().split()
    )
    pdf_variants = {
        "hex": make_pdf(b"BT <%b> Tj ET" % WARNING_TEXT.encode().hex().encode()),
        "kerned": make_pdf(b"BT [%b] TJ ET" % kerned_text),
        "part picture": make_pdf(
            b"BT (%b) Tj ET" % ROUTINE_TEXT.encode(), b"q /Im1 Do Q"
        ),
        "routine": make_pdf_with_text(ROUTINE_TEXT),
        "truncated": make_pdf_with_text(ROUTINE_TEXT)[:-8],
    }
    site.land(
        "accounts_pdfs", [make_pdf_row(*variant) for variant in pdf_variants.items()]
    )
    result_df = reading.analyze_accounts(site.book()).selectExpr(
        "company_number", "going_concern_ev", "error IS NOT NULL"
    )
    assert collect_sorted_rows(result_df) == [
        ("hex", WARNING_TEXT, False),
        ("kerned", WARNING_TEXT, False),
        ("part picture", None, True),
        ("routine", "", False),
        ("truncated", None, True),
    ]


def test_reread_accounts_upserts_pdfs_and_updates_flags_idempotently(site):
    warning_pdf = make_pdf_with_text(WARNING_TEXT)
    routine_pdf = make_pdf_with_text(ROUTINE_TEXT)
    image_pdf = make_pdf(b"q /Im1 Do Q")
    stored_pdfs = {
        "changed": routine_pdf,
        "same": warning_pdf,
        "stale": warning_pdf,
        "unreadable": warning_pdf,
        "without": None,
    }
    site.land("accounts_pdfs", [make_pdf_row(*row) for row in stored_pdfs.items()])
    incoming_scans = [
        ("changed", image_pdf, 6),
        ("changed", warning_pdf, 6),
        ("changed", b"<html>", 9),
        ("new", routine_pdf, 1),
        ("same", warning_pdf, 6),
        ("stale", routine_pdf, 5),
        ("unreadable", image_pdf, 6),
    ]
    site.land(
        "accounts_scans",
        [
            {"scan_id": scan_id, **make_pdf_row(*row)}
            for scan_id, row in enumerate(incoming_scans)
        ]
        * 2,
    )

    digests = {
        content: hashlib.sha256(content).hexdigest()
        for content in (warning_pdf, routine_pdf, image_pdf)
    }
    stable_columns = ("company_number", "pdf_sha256", "read_sha256", "going_concern")
    first_run_rows = collect_sorted_rows(
        reading.reread_accounts(site.book()), *stable_columns, "action", "reread"
    )
    assert first_run_rows == [
        ("changed", digests[warning_pdf], digests[warning_pdf], True, "updated", True),
        ("new", digests[routine_pdf], digests[routine_pdf], False, "inserted", True),
        ("same", digests[warning_pdf], digests[warning_pdf], True, "updated", False),
        ("stale", digests[warning_pdf], digests[warning_pdf], True, "kept", False),
        ("unreadable", digests[image_pdf], digests[warning_pdf], True, "updated", True),
        ("without", None, None, None, "kept", False),
    ]
    assert collect_sorted_rows(site.book()["refused_scans"]) == [
        (2, "changed", "not_a_pdf")
    ]
    assert collect_sorted_rows(site.book()["outdated_readings"], "company_number") == [
        ("unreadable",)
    ]

    tables = ("accounts_pdfs", "model_answers", "extracted_flags")
    rows_before_rerun = [collect_sorted_rows(site.book()[name]) for name in tables]
    assert len(rows_before_rerun[1]) == 7
    assert collect_sorted_rows(
        reading.reread_accounts(site.book()), *stable_columns
    ) == [row[:4] for row in first_run_rows]
    assert [
        collect_sorted_rows(site.book()[name]) for name in tables
    ] == rows_before_rerun


def test_rule_based_extraction_passes_evaluation_on_held_out_text(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    reprocessed_df = accounts.accounts_reread_run(spark, data_dir).filter(
        "reread AND read_sha256 = pdf_sha256"
    )
    micro_metrics = (
        extraction_metrics(
            reprocessed_df, create_book(spark, data_dir)["extraction_labels"]
        )
        .filter("flag = 'micro'")
        .first()
    )
    assert micro_metrics.passed, micro_metrics


def read_exported_rows(site, table: str) -> list[dict]:
    """Read a table's exported rows with a plain CSV reader, using the manifest at the fixed `current.csv` path."""
    export_dir = site.root / "exports"
    manifest = csv.DictReader((export_dir / "current.csv").read_text().splitlines())
    files = [
        export_dir / entry["file"] for entry in manifest if entry["table"] == table
    ]
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_interrupted_rotation_resumes_and_exposes_only_second_export(site):
    retired_company, sampled_company = sorted(
        "12",
        key=lambda number: hashlib.md5(f"{number}seed".encode()).hexdigest(),
        reverse=True,
    )
    site.land(
        "companies_raw",
        [make_raw_company(retired_company), make_raw_company(sampled_company)],
    )
    site.land("sample_targets", [(retired_company,)])
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                retired_company,
                {"type": "dormant"},
                [make_officer_appointment("leaves")],
            )
        ],
    )
    site.land("officer_appointments", [make_officer_history("leaves", 1)])
    insolvencies_response = make_api_response(
        9,
        "arrives",
        "appointments",
        make_appointments_page(range(10), 10, "liquidation"),
        start=0,
    )
    site.land(
        "api_responses",
        [
            *make_company_responses(
                1, sampled_company, make_officer_appointment("arrives")
            ),
            insolvencies_response,
        ],
    )
    site.land("document_responses", [])

    export_fns = [publish.export_reports, mock.Mock(side_effect=InterruptedError)]
    interrupt_second_export = mock.patch.object(
        publish, "export_reports", lambda *args: export_fns.pop(0)(*args)
    )
    with interrupt_second_export, pytest.raises(InterruptedError):
        rotation.rotate_sample(site.book(), site.exports, "salt", "seed", 1)
    changes_df = rotation.rotate_sample(site.book(), site.exports, "salt", "seed", 1)

    assert set(collect_sorted_rows(changes_df)) == {
        (retired_company, False, True, False, False, 2, 0, "Low", "None"),
        (sampled_company, True, False, True, False, 0, 3, "None", "Medium"),
    }
    assert collect_sorted_rows(site.book()["purged_rows"]) == [
        ("company_enrichment", retired_company),
        ("officer_appointments", "leaves"),
    ]
    scores = [
        (row["company_number"], row["risk_score"])
        for row in read_exported_rows(site, "company_risk")
    ]
    assert sorted(scores) == sorted([(retired_company, "0"), (sampled_company, "3")])
