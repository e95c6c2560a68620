"""Tests for the portfolio, coverage and usage reports, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from firmwatch.operators import portfolio, quality, reports, rule_review, usage
from firmwatch.operators.names import find_phoenix_companies
from firmwatch.operators.network import compute_volume_adjusted_risk
from firmwatch.operators.scoring import risk_score
from firmwatch.policy import RULES
from tests.support import (
    AS_OF,
    make_enrichment_row,
    make_df,
    make_officer_history,
    timestamp_at_minute,
    make_officer_appointment,
    make_api_response,
    collect_sorted_rows,
)


def make_risk_fact_df(spark, **flags_by_company):
    """Build a scored risk fact DataFrame from the names of the flags set for each company."""
    flags_ddl = ", ".join(f"{rule.name} BOOLEAN" for rule in RULES)
    schema = f"company_number STRING, company_name STRING, sic_code STRING, is_enriched BOOLEAN, {flags_ddl}"
    rows = [
        (key, key, None, True, *(rule.name in flag_names for rule in RULES))
        for key, flag_names in flags_by_company.items()
    ]
    return risk_score(make_df(spark, schema, rows))


def test_flag_filter_never_drops_companies(spark):
    fact_df = make_risk_fact_df(
        spark,
        a=["f_strike_off", "f_accounts_overdue", "f_dormant"],
        b=["f_going_concern"],
        c=["f_dormant"],
    )
    unpivoted_df = reports.unpivot_flags(fact_df)
    assert collect_sorted_rows(
        reports.filter_report(
            fact_df, unpivoted_df, ["High", "Medium"], ["Dormant", "Accounts overdue"]
        )
    ) == [
        ("a", "High", 8, 3, 2, "Accounts overdue; Dormant"),
        ("b", "Medium", 3, 1, 0, ""),
    ]
    assert collect_sorted_rows(
        reports.filter_report(fact_df, unpivoted_df), "company_number", "chosen_flags"
    ) == [("a", 3), ("b", 1), ("c", 1)]
    assert (
        collect_sorted_rows(reports.filter_report(fact_df, unpivoted_df, tiers=[]))
        == []
    )


def test_computes_flag_influence_and_overlap(spark):
    fact_df = make_risk_fact_df(
        spark, a=["f_strike_off", "f_going_concern", "f_dormant"], b=["f_dormant"], c=[]
    )
    assert collect_sorted_rows(rule_review.compute_flag_influence(fact_df)) == [
        ("f_dormant", 2, 2, 1, 1, 0),
        ("f_going_concern", 3, 1, 0, 1, 1),
        ("f_strike_off", 3, 1, 0, 1, 1),
    ]
    assert collect_sorted_rows(
        rule_review.compute_flag_overlap(fact_df), "flag_a", "flag_b", "overlap"
    ) == [
        ("f_dormant", "f_going_concern", 0.5),
        ("f_dormant", "f_strike_off", 0.5),
        ("f_going_concern", "f_strike_off", 1.0),
    ]


def test_shared_address_requires_five_companies_and_lists_top_three_by_risk(spark):
    fact_df = make_risk_fact_df(
        spark, **{**dict.fromkeys("abcdfghi", []), "e": ["f_strike_off", "f_dormant"]}
    )
    company_rows = [
        (key, "X1" if key <= "e" else "Y1", date(2025, 7, 21 if key == "a" else 20))
        for key in "abcdefghi"
    ]
    companies_df = make_df(
        spark,
        "company_number STRING, postcode_key STRING, incorporation_date DATE",
        company_rows,
    )
    assert collect_sorted_rows(
        portfolio.find_shared_addresses(fact_df, companies_df, AS_OF)
    ) == [("X1", 5, 0, 1, 0, 1.0, "e,a,b")]


def test_trailing_12_month_window_includes_months_without_filings(spark):
    filing_dates = [
        date(2025, 1, 31),
        date(2025, 1, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
        None,
    ]
    filings_df = make_df(
        spark,
        "company_number STRING, filing_date DATE, filing_category STRING",
        [("a", filing_date) for filing_date in filing_dates],
    )
    assert collect_sorted_rows(
        portfolio.aggregate_filing_activity(filings_df, make_risk_fact_df(spark, a=[]))
    ) == [
        (date(2025, 1, 1), "(none)", "None", 2, 1, 2),
        (date(2025, 12, 1), "(none)", "None", 1, 1, 3),
        (date(2026, 1, 1), "(none)", "None", 1, 1, 2),
    ]


def test_network_coverage_assigns_first_matching_reason_per_company(site):
    resigned_officer = make_officer_appointment("known", resigned_on="2020-01-01")
    officers_by_reason = {
        "no_officers": [],
        "no_active_officer": [resigned_officer],
        "no_human_officer": [resigned_officer, make_officer_appointment("known", None)],
        "no_officer_id": [
            make_officer_appointment("known", "corporate-director"),
            make_officer_appointment(None),
        ],
        "no_history": [
            resigned_officer,
            make_officer_appointment("empty"),
            make_officer_appointment("stranger"),
        ],
        "assessable": [
            make_officer_appointment("stranger"),
            make_officer_appointment("known"),
        ],
    }
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(reason, posts=officers)
            for reason, officers in officers_by_reason.items()
        ],
    )
    site.land(
        "officer_appointments",
        [make_officer_history("known", 1), make_officer_history("empty", 0)],
    )
    book = site.book()
    coverage_df = quality.compute_network_coverage(
        book["company_live"], book["officers"], book["company_network_flag"]
    )
    assert collect_sorted_rows(coverage_df, "reason", "companies") == [
        (reason, 1) for reason in sorted(officers_by_reason)
    ]


def test_volume_adjusted_risk_flags_insolvencies_explained_by_portfolio_size(spark):
    schema = "officer_id STRING, total_companies BIGINT, insolvent_companies BIGINT, classification STRING"
    director_rows = [
        ("busy", 191, 15, "network_risk_high"),
        ("odd", 9, 5, "network_risk_medium"),
    ]
    assert collect_sorted_rows(
        compute_volume_adjusted_risk(make_df(spark, schema, director_rows)),
        "officer_id",
        "z_score",
        "volume_only",
    ) == [
        ("busy", pytest.approx(-4.1 / (191 * 0.09) ** 0.5), True),
        ("odd", pytest.approx(4.1 / 0.9), False),
    ]
    all_insolvent_df = make_df(spark, schema, [("only", 5, 5, "network_risk_medium")])
    assert collect_sorted_rows(
        compute_volume_adjusted_risk(all_insolvent_df), "z_score", "volume_only"
    ) == [(None, False)]


def test_phoenix_company_requires_shared_officer(spark):
    similar_pairs_df = make_df(
        spark,
        "failed_number STRING, active_number STRING, similarity DOUBLE",
        [("1", "2", 1), ("1", "3", 1)],
    )
    appointments_df = make_df(
        spark, "officer_id STRING, company_number STRING", zip("aaabbc", "112123")
    )
    assert collect_sorted_rows(
        find_phoenix_companies(similar_pairs_df, appointments_df)
    ) == [("1", "2", 1.0, 2, "a")]


def test_rate_window_is_start_inclusive_and_end_exclusive(spark):
    responses = [make_api_response(1, "a", "profile", status=429, at=0)] * 2 + [
        make_api_response(2, "a", "profile", status=None, at=4.99)
    ]
    windows_df = usage.api_rate_windows(
        make_df(
            spark,
            "api_responses",
            [*responses, make_api_response(3, "a", "profile", at=5)],
        ),
        limit=1,
    )
    counts_by_start = {
        start: counts for start, *counts in collect_sorted_rows(windows_df)
    }
    assert list(counts_by_start) == [
        timestamp_at_minute(start) for start in range(-4, 6)
    ]
    assert (
        counts_by_start[timestamp_at_minute(0)],
        counts_by_start[timestamp_at_minute(5)],
    ) == ([2, 1, 1, True], [1, 0, 0, False])


def test_over_budget_only_when_spend_strictly_exceeds_budget(spark):
    calls = [
        {
            "call_id": 1,
            "in_tokens": 50_000,
            "out_tokens": 10_000,
            "called_at": timestamp_at_minute(-0.01),
        },
        {"call_id": 2, "in_tokens": 100_001, "called_at": timestamp_at_minute(0)},
    ]
    assert collect_sorted_rows(
        usage.compute_daily_spend(make_df(spark, "model_calls", calls * 2)),
        "call_date",
        "cost_gbp",
        "over_budget",
    ) == [
        (date(2026, 7, 13), 0.1, False),
        (date(2026, 7, 14), 0.100001, True),
    ]
