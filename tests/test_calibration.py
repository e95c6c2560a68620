"""Tests for the network rule variants, using hand-computed results for officers at each threshold boundary."""

import json

import pytest

from firmwatch.operators import calibration
from firmwatch.operators.flatten import flatten_officers
from firmwatch.queries.network import unflagged_exposure
from firmwatch.session import checkpoint
from tests.support import (
    make_enrichment_row,
    make_df,
    make_officer_history,
    make_appointments_page,
    make_officer_appointment,
    make_raw_company,
    collect_sorted_rows,
)

PORTFOLIO_SCHEMA = """
    officer_id STRING, total_companies BIGINT, insolvent_companies BIGINT, dissolved_companies BIGINT,
    adverse_companies BIGINT, officer_name STRING"""

PORTFOLIOS = [
    ("two", 2, 2, 0, 2),
    ("half", 6, 1, 2, 3),
    ("under half", 7, 3, 0, 3),
    ("four", 30, 4, 8, 12),
    ("five", 30, 5, 1, 6),
    ("nine", 12, 9, 2, 11),
    ("ten", 10, 10, 0, 10),
    ("stale", 99, 50, 0, 50),
]

OFFICERS_BY_COMPANY = {
    "A": ["two"],
    "B": ["half", "under half"],
    "C": ["four"],
    "D": ["five", "two"],
    "E": ["nine"],
    "F": ["ten", "nine"],
    "G": ["no history"],
}


@pytest.fixture(scope="module")
def base(spark):
    """Return the officers, portfolios and calibration profile DataFrames."""
    enrichment_rows = [
        make_enrichment_row(company, posts=map(make_officer_appointment, officer_ids))
        for company, officer_ids in OFFICERS_BY_COMPANY.items()
    ]
    enrichment_rows.append(
        make_enrichment_row(
            "H",
            posts=[
                make_officer_appointment("stale", resigned_on="2020-01-01"),
                make_officer_appointment("stale", "corporate-director"),
            ],
        )
    )
    officers_df = checkpoint(
        flatten_officers(make_df(spark, "company_enrichment", enrichment_rows))
    )
    portfolios_df = make_df(spark, PORTFOLIO_SCHEMA, PORTFOLIOS)
    return (
        officers_df,
        portfolios_df,
        checkpoint(calibration.calibration_profile(officers_df, portfolios_df)),
    )


def test_officer_rule_thresholds_are_inclusive(base):
    *_, profile_df = base
    assert collect_sorted_rows(calibration.naive_rule_rate(profile_df)) == [
        (6, 7, 85.7)
    ]
    assert collect_sorted_rows(calibration.ratio_rule_rate(profile_df)) == [(3, 7)]
    assert collect_sorted_rows(calibration.insolvent_rule_rate(profile_df)) == [(5, 7)]
    assert collect_sorted_rows(calibration.final_rule_bands(profile_df)) == [
        (1, 2, 3, 7)
    ]


def test_companies_are_counted_once_by_highest_risk_officer(base):
    officers_df, _, profile_df = base
    assert collect_sorted_rows(calibration.calibration_sanity(*base)) == [(8, 8, 7, 6)]
    assert collect_sorted_rows(
        calibration.company_rule_comparison(officers_df, profile_df)
    ) == [(6, 5, 1, 2, 3)]
    assert collect_sorted_rows(calibration.rule_comparison(*base)) == [
        (8, 8, 7, 6, 85.7, 3, 5, 1, 2, 3, 6, 5, 1, 2, 3)
    ]


def test_rankings_break_ties_by_officer_id_and_compare_rounded_ratios(base):
    *_, profile_df = base
    assert collect_sorted_rows(
        calibration.top_linked_directors(profile_df, 3), "position", "officer_id"
    ) == [(1, "five"), (2, "four"), (3, "nine")]
    inflated_df = calibration.top_inflated_directors(profile_df, 4)
    assert collect_sorted_rows(
        inflated_df, "position", "officer_id", "adverse_to_insolvent_x"
    ) == [(1, "four", 3.0), (2, "half", 3.0), (3, "five", 1.2), (4, "nine", 1.2)]


def test_sweep_count_and_ratio_thresholds_are_inclusive(base):
    officers_df, _, profile_df = base
    grid = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            calibration.threshold_sweep(officers_df, profile_df)
        )
    }
    assert len(grid) == 2 * 20 * 4
    assert grid["adverse", 2, 0] == (7, 7, 6, 6)
    assert grid["adverse", 3, 0] == (6, 7, 5, 6)
    assert grid["adverse", 3, 50] == (3, 7, 3, 6)
    assert grid["insolvent", 5, 0] == (3, 7, 3, 6)
    assert grid["insolvent", 9, 75] == (2, 7, 2, 6)
    assert grid["insolvent", 10, 75] == (1, 7, 1, 6)
    assert grid["insolvent", 11, 0] == (0, 7, 0, 6)


def test_unflagged_exposure_requires_active_non_corporate_appointment(site):
    fields_by_company = {
        "exposed": {"officer_role": "secretary"},
        "flagged already": {"officer_role": "director"},
        "resigned": {"officer_role": "director", "resigned_on": "2020-02-20"},
        "unreadably resigned": {
            "officer_role": "director",
            "resigned_on": "2020-02-30",
        },
        "corporate": {"officer_role": "corporate-secretary"},
        "no role": {},
    }
    appointments = make_appointments_page(range(10), status="liquidation")
    appointments["items"] += [
        {"appointed_to": {"company_number": number}, **fields}
        for number, fields in fields_by_company.items()
    ]
    site.land(
        "officer_appointments",
        [make_officer_history("risky", 0) | {"appointments": json.dumps(appointments)}],
    )
    site.land("companies_raw", list(map(make_raw_company, fields_by_company)))
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "flagged already", posts=[make_officer_appointment("risky")]
            )
        ],
    )
    assert collect_sorted_rows(unflagged_exposure(site.spark, str(site.landing))) == [
        ("exposed", 3, 10, "risky", None)
    ]
