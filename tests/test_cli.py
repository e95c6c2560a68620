import pytest

from firmwatch import cli
from firmwatch.operators.reports import build_watchlist
from firmwatch.plans import build
from tests.support import (
    assert_same_rows,
    make_model_call,
    make_enrichment_row,
    make_filing,
    make_officer_appointment,
    make_raw_company,
    make_model_reply,
    collect_sorted_rows,
    run_reference_statement,
)


def run_cli(env, *args):
    common_args = [
        "--landing",
        env.landing,
        "--warehouse",
        env.warehouse,
        "--as-of",
        "2026-07-21",
    ]
    return cli.main([str(arg) for arg in (*args, *common_args)])


def test_refresh_rerun_after_interruption_matches_reference(
    site, data_root, monkeypatch, capsys
):
    def raise_interrupted(catalog):
        raise InterruptedError

    site.land_copy(data_root / "sf0.001")
    salt_file = site.root / "salt"
    salt_file.write_text("made-up-for-this-test\n")
    export_args = ["--exports", site.root / "exports"]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build, "build_network_risk", raise_interrupted)
        run_cli(site, "refresh", *export_args, "--salt-file", salt_file)
    assert run_cli(site, "refresh", *export_args, "--salt-file", salt_file) == 0
    assert "pending_work" in capsys.readouterr().out

    assert run_cli(site, "reconcile", *export_args) == 0
    watchlist_df = build_watchlist(
        site.exports.read("company_risk"),
        extra_columns=["is_enriched", "is_ai_extracted"],
    )
    assert_same_rows(
        watchlist_df,
        run_reference_statement(data_root / "sf0.001", "warehouse_refresh"),
    )


def test_drawn_sample_populates_fetcher_work_lists(site):
    site.land(
        "companies_raw", [make_raw_company(f"{number:08d}") for number in range(1, 11)]
    )
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "00000005",
                posts=[make_officer_appointment("a")],
                filings=[make_filing("2026-01-01", "link")],
            )
        ],
    )
    assert (
        run_cli(site, "draw-sample", "--seed", "test-seed", "--size", 3)
        == run_cli(site, "work-lists")
        == 0
    )
    catalog = site.book()
    assert collect_sorted_rows(catalog["pending_companies"]) == [
        ("00000003", 1, 1),
        ("00000007", 2, 1),
    ]
    assert collect_sorted_rows(catalog["pending_officers"], "officer_id") == [("a",)]
    assert collect_sorted_rows(catalog["pending_documents"], "kind", "doc_url") == [
        ("pdf", "link"),
        ("text", "link"),
    ]


def test_apply_runs_operator_on_named_tables(site):
    site.land(
        "companies_raw", [make_raw_company("1", accounts_nextduedate="11/07/2026")]
    )
    operator = "firmwatch.operators.sketches:overdue_quantiles"
    output_path = str(site.root / "result")
    assert (
        run_cli(
            site,
            "apply",
            "--operator",
            operator,
            "--tables",
            "companies",
            "--output",
            output_path,
        )
        == 0
    )
    assert collect_sorted_rows(
        site.spark.read.parquet(output_path), "sic_code", "max_days"
    ) == [("(all)", 10), ("(none)", 10)]


def test_evaluate_exits_nonzero_when_micro_average_quality_gate_fails(site):
    site.land("accounts_pdfs", [{"company_number": "1", "pdf_bytes": b"%PDF"}])
    site.land("extraction_labels", [("1", True, True, True)])
    site.land("model_calls", [make_model_call(1, "1", make_model_reply(False))])
    assert run_cli(site, "evaluate") == 1
    assert site.book()["extraction_metrics"].count() == 4
    site.land("model_calls", [make_model_call(2, "1", make_model_reply(True))])
    assert run_cli(site, "evaluate") == 0


def test_trial_load_is_off_by_default_and_export_requires_salt():
    parser = cli.build_parser()
    path_args = ["--landing", "in", "--warehouse", "out"]
    assert "rows_per_file" not in parser.parse_args(["load-register", *path_args])
    assert (
        parser.parse_args(["load-register", "--trial", *path_args]).rows_per_file
        == 10_000
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["export", "--exports", "csv", *path_args])
