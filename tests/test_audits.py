"""Tests for reports and audits on a five-company dataset, with all expected rows computed by hand."""

import json
from datetime import date

import pytest

from firmwatch.operators import (
    documents,
    evaluation,
    histories,
    portfolio,
    quality,
    reports,
    rule_review,
    sketches,
)
from firmwatch.plans import build, ingest, publish
from firmwatch.plans.book import load_risk_signals
from firmwatch.queries.accounts import (
    extraction_flag_rates,
    flag_rates_by_kind,
    prompt_accuracy,
)
from tests.support import (
    PipelineEnv,
    make_model_call,
    make_enrichment_row,
    make_filing,
    make_df,
    make_officer_history,
    make_appointments_page,
    make_officer_appointment,
    make_raw_company,
    make_model_reply,
    collect_sorted_rows,
)

PRESENT_DISCLOSURE = {"present": True, "evidence": "quote"}


@pytest.fixture(scope="module")
def firms(spark, tmp_path_factory):
    """Scores: 1 has 9 (overdue, network, going concern), 2 has 2 (dormant), 4 has 3 (overdue), 3 and 5 have 0."""
    env = PipelineEnv(spark, tmp_path_factory.mktemp("firms"))
    bakery_columns = {
        "siccode_sictext_1": "10710 - Baking",
        "incorporationdate": "01/02/2001",
    }
    overdue_columns = {"accounts_nextduedate": "01/01/2026"}
    env.land(
        "companies_raw",
        [
            make_raw_company("1", regaddress_posttown="Ayr", **bakery_columns),
            make_raw_company(
                "2", regaddress_posttown=" AYR", **bakery_columns, **overdue_columns
            ),
            make_raw_company("3", **bakery_columns),
            make_raw_company("4", **overdue_columns),
            make_raw_company(
                "5", companystatus="Liquidation", incorporationdate="31/02/2001"
            ),
            make_raw_company(None),
        ],
    )
    overdue_profile = {
        "company_status": "active",
        "accounts": {"next_accounts": {"overdue": True}},
    }
    dormant_profile = {
        "type": "dormant",
        "accounts": {"next_accounts": {"overdue": False}},
    }
    dormant_accounts_profile = {
        "company_status": "active",
        "accounts": {"last_accounts": {"type": "dormant"}},
    }
    resigned_before_appointed = make_officer_appointment(
        "b",
        appointed_on="2010-01-02",
        resigned_on="2010-01-01",
        is_pre_1992_appointment=True,
    )
    resigned_same_day = make_officer_appointment(
        "b", appointed_on="2010-01-01", resigned_on="2010-01-01"
    )
    env.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "1",
                overdue_profile,
                [make_officer_appointment("a"), resigned_before_appointed],
                [make_filing("2025-03-10", "/1"), make_filing(None, None)],
            ),
            make_enrichment_row(
                "2",
                dormant_profile,
                [
                    resigned_same_day,
                    make_officer_appointment(None, "corporate-director"),
                ],
                [make_filing("2025-03-10", "/2")],
            ),
            make_enrichment_row(
                "3", dormant_accounts_profile, [make_officer_appointment("b")]
            ),
            make_enrichment_row("gone", {"company_status": "dissolved"}),
        ],
    )
    incomplete_history = {
        "appointments": json.dumps(make_appointments_page(["a-0", "x"])),
        "total_results": 3,
        "pages_complete": False,
    }
    env.land(
        "officer_appointments",
        [
            make_officer_history("a", 10) | {"total_results": 10},
            make_officer_history("b", 0) | incomplete_history,
        ],
    )
    env.land(
        "accounts_pdfs",
        [
            {"company_number": "1", "pdf_bytes": b"x", "filing_date": date(2025, 3, 9)},
            {
                "company_number": "2",
                "pdf_bytes": b"x",
                "filing_date": date(2025, 3, 10),
            },
        ],
    )
    env.land(
        "model_calls",
        [
            make_model_call(1, "1", make_model_reply(related_party=PRESENT_DISCLOSURE))
            | {"prompt_version": "v1"},
            make_model_call(
                2,
                "1",
                make_model_reply(
                    going_concern=PRESENT_DISCLOSURE, accounts_kind="micro"
                ),
            )
            | {"prompt_version": "v2"},
            make_model_call(3, "4", make_model_reply()) | {"prompt_version": "v1"},
        ],
    )
    env.land("extraction_labels", [("1", True, False, False)])
    for job in (build.build_silver, build.build_network_risk, build.build_risk_fact):
        job(env.book())
    return env


@pytest.fixture(scope="module")
def book(firms):
    return firms.book()


def test_silver_tables_drop_helper_column_and_cleaning_losses_are_counted(book):
    assert not any(
        "unreadable" in book[name].columns
        for name in ("companies", "company_live", "officers", "filings")
    )
    assert collect_sorted_rows(book["cleaning_losses"]) == [
        ("companies", "company_number", "null_key", 1),
        ("companies", "company_number", "repeated_key", 0),
        ("companies", "incorporation_date", "unreadable_value", 1),
    ]


def test_watchlist_ranks_by_score_then_company_number_and_prefers_live_values(book):
    watchlist_df = reports.build_watchlist(publish.build_company_report(book))
    assert collect_sorted_rows(
        watchlist_df,
        "position",
        "company_number",
        "company_status",
        "sic_description",
        "risk_score",
    ) == [
        (1, "1", "active", "Baking", 9),
        (2, "4", "Active", None, 3),
        (3, "2", "Active", "Baking", 2),
        (4, "3", "active", "Baking", 0),
        (5, "5", "Liquidation", None, 0),
    ]


def test_tiers_are_ranked_by_company_count_then_name(book):
    assert collect_sorted_rows(
        reports.compute_tier_distribution(book["fact_risk_flag"])
    ) == [
        ("High", 2, 1, 0.2),
        ("Low", 3, 1, 0.2),
        ("Medium", 4, 1, 0.2),
        ("None", 1, 2, 0.4),
    ]


def test_risk_rolls_up_by_sector_and_town(book):
    rollup_df = portfolio.aggregate_risk_by_sector_town(
        book["fact_risk_flag"], book["companies"]
    )
    assert collect_sorted_rows(rollup_df) == [
        ("all", "(all)", "(all)", 5, 3, 1, 1, 2.8, 9),
        ("sector", "(none)", "(all)", 2, 0, 0, 1, 1.5, 3),
        ("sector", "10710", "(all)", 3, 3, 1, 0, 11 / 3, 9),
        ("sector_town", "(none)", "(none)", 2, 0, 0, 1, 1.5, 3),
        ("sector_town", "10710", "(none)", 1, 1, 0, 0, 0.0, 0),
        ("sector_town", "10710", "AYR", 2, 2, 1, 0, 5.5, 9),
        ("town", "(all)", "(none)", 3, 1, 0, 1, 1.0, 3),
        ("town", "(all)", "AYR", 2, 2, 1, 0, 5.5, 9),
    ]


def test_quality_audit_counts_each_issue_against_its_own_denominator(book):
    table_names = (
        "companies",
        "company_live",
        "officers",
        "filings",
        "officer_appointments",
        "appointment_links",
    )
    assert collect_sorted_rows(
        quality.audit_source_quality(*(book[name] for name in table_names)).drop(
            "share"
        )
    ) == [
        ("corporate_officer", 1, 5),
        ("incomplete_history", 1, 2),
        ("no_live_status", 1, 4),
        ("no_officer_id", 1, 5),
        ("not_on_register", 1, 4),
        ("officers_truncated", 0, 4),
        ("pre_1992", 1, 5),
        ("resigned_before_appointed", 1, 5),
        ("status_conflict", 1, 11),
        ("undated_filing", 1, 3),
    ]


def test_boundary_cases_for_filings_page_completeness_and_outdated_documents(book):
    filing_date = date(2025, 3, 10)
    assert collect_sorted_rows(
        book["fact_filing"], "company_number", "filing_date"
    ) == [("1", filing_date), ("2", filing_date)]
    completeness_df = histories.check_page_completeness(book["officer_appointments"])
    assert collect_sorted_rows(completeness_df.drop("officer_name")) == [
        ("a", 10, 10, True),
        ("b", 3, 2, False),
    ]
    outdated_df = documents.find_outdated_documents(
        book["latest_accounts"], book["accounts_documents"], book["accounts_pdfs"]
    )
    assert collect_sorted_rows(outdated_df) == [
        ("pdf", "1", date(2025, 3, 9), filing_date, 1, "/1")
    ]


def test_extraction_coverage_and_cohort_bias(book):
    table_names = (
        "companies",
        "company_live",
        "latest_accounts",
        "pdf_digests",
        "extracted_flags",
    )
    assert collect_sorted_rows(
        quality.compute_extraction_coverage(*(book[name] for name in table_names))
    ) == [
        ("extracted", 2001, 1, 1 / 3),
        ("no_linked_document", 2001, 1, 1 / 3),
        ("not_extractable", 2001, 1, 1 / 3),
    ]
    bulk_row, enriched_row = collect_sorted_rows(
        quality.compute_cohort_bias(book["fact_risk_flag"])
    )
    assert bulk_row == ("bulk", 2, 1, 0.5, pytest.approx(0.125**0.5))
    assert enriched_row == ("enriched", 3, 1, 1 / 3, pytest.approx((2 / 27) ** 0.5))


def test_register_snapshot_is_cross_tabulated_with_live_values(book):
    crosstab_df = quality.compare_register_to_live(
        book["companies"], book["company_live"]
    )
    assert collect_sorted_rows(crosstab_df) == [
        ("accounts_overdue", "(none)", "(none)", 1, 1 / 3),
        ("accounts_overdue", "(none)", "true", 1, 1 / 3),
        ("accounts_overdue", "true", "false", 1, 1 / 3),
        ("conf_stmt_overdue", "(none)", "(none)", 3, 1.0),
        ("status", "Active", "(none)", 1, 1 / 3),
        ("status", "Active", "active", 2, 2 / 3),
    ]


def test_blind_spots_include_only_unset_flags(book):
    assert collect_sorted_rows(
        rule_review.find_rule_blind_spots(load_risk_signals(book))
    ) == [("3", "f_dormant", "dormant"), ("5", "f_insolvency_history", "Liquidation")]


def test_frequent_officer_threshold_is_inclusive(book):
    assert collect_sorted_rows(
        sketches.find_frequent_officers(book["officers"], one_in=4)
    ) == [("a", 1, 4), ("b", 3, 4)]
    assert collect_sorted_rows(
        sketches.find_frequent_officers(book["officers"], one_in=3)
    ) == [("b", 3, 4)]


def test_reconciliation_detects_rows_missing_from_export(book):
    directors_df = book["director_network_risk"]
    company_report_df = publish.build_company_report(book).filter(
        "company_number <> '2'"
    )
    assert collect_sorted_rows(
        quality.reconcile_exports(
            book["fact_risk_flag"], directors_df, company_report_df, directors_df
        )
    ) == [
        ("enriched_companies", 3, 2, False),
        ("extracted_companies", 1, 1, True),
        ("flagged_directors", 1, 1, True),
        ("network_flagged_companies", 1, 1, True),
    ]


def test_colliding_aliases_are_summed_before_ranking(spark):
    masked_df = make_df(
        spark,
        "director STRING, insolvent_companies BIGINT",
        [("B", 2), ("C", 1), ("C", 2), ("A", 2)],
    )
    assert collect_sorted_rows(reports.rank_directors_by_insolvency(masked_df)) == [
        ("A", 2, 2),
        ("B", 3, 2),
        ("C", 1, 3),
    ]


def test_prompt_versions_are_compared_overall_and_on_shared_companies(firms):
    query_args = firms.spark, str(firms.landing)
    assert collect_sorted_rows(
        extraction_flag_rates(*query_args).filter("flag <> 'auditor_resignation'")
    ) == [
        ("v1", "going_concern", 2, 0, 0.0, 1, 0),
        ("v1", "related_party", 2, 1, 0.5, 1, 1),
        ("v2", "going_concern", 1, 1, 1.0, 1, 1),
        ("v2", "related_party", 1, 0, 0.0, 1, 0),
    ]
    micro_average_df = prompt_accuracy(*query_args).filter(
        f"flag = '{evaluation.MICRO_AVERAGE}'"
    )
    assert collect_sorted_rows(
        micro_average_df, "prompt_version", "tp", "fp", "fn", "tn"
    ) == [("v1", 0, 1, 1, 1), ("v2", 1, 0, 0, 2)]
    assert collect_sorted_rows(flag_rates_by_kind(*query_args)) == [
        ("micro", "auditor_resignation", 1, 0, 0.0),
        ("micro", "going_concern", 1, 1, 1.0),
        ("micro", "related_party", 1, 0, 0.0),
    ]


def test_column_profile_distinguishes_missing_values_null_tokens_and_regular_values(
    spark,
):
    values = [None, "", "NA", "NA", "NA", " NA", "éééé", "éééé", "b", "b"]
    tables = {
        "full": make_df(spark, "name STRING", zip(values)),
        "empty": make_df(spark, "name STRING", []),
    }
    assert collect_sorted_rows(
        quality.profile_columns(tables, ["name"], ["NA", ""])
    ) == [
        ("empty", "name", 0, 0, 0, 0, None, None, 0),
        ("full", "name", 10, 2, 3, 3, 4, "b", 2),
    ]


def test_null_tokens_are_opt_in_and_match_whole_values_only(site):
    lines = ["CompanyNumber,CompanyName", "1,NA", "2,NA LTD"]
    site.land(
        "register_lines",
        [
            ("BasicCompanyData.csv", line_number, line)
            for line_number, line in enumerate(lines, 1)
        ],
    )
    ingest.load_register(site.book())
    assert collect_sorted_rows(site.book()["companies_raw"], "companyname") == [
        ("NA",),
        ("NA LTD",),
    ]
    ingest.load_register(site.book(), null_tokens=["NA"])
    assert collect_sorted_rows(site.book()["companies_raw"], "companyname") == [
        (None,),
        ("NA LTD",),
    ]
