from dataclasses import replace
from datetime import date

from firmwatch.operators import calibration, reports
from firmwatch.operators.flatten import flatten_appointments, flatten_officers
from firmwatch.operators.network import (
    company_network_flag,
    director_network_risk,
    aggregate_officer_portfolios,
)
from firmwatch.operators.officers import (
    compute_officer_turnover,
    backtest_turnover_flag,
)
from firmwatch.operators.scoring import (
    build_evidence_trail,
    compute_risk_flags,
    risk_score,
)
from firmwatch.plans import build
from firmwatch.plans.book import load_risk_signals
from firmwatch.policy import RULES_BY_NAME, RULES
from tests.support import (
    AS_OF,
    LINKS_SCHEMA,
    make_model_call,
    make_enrichment_row,
    make_df,
    make_officer_history,
    make_officer_appointment,
    make_raw_company,
    make_model_reply,
    collect_sorted_rows,
)

PROFILE_SCHEMA = """
    officer_id STRING, total_companies BIGINT, insolvent_companies BIGINT, dissolved_companies BIGINT,
    adverse_companies BIGINT"""


def make_officers_df(spark, **officers_by_company):
    return flatten_officers(
        make_df(
            spark,
            "company_enrichment",
            [
                make_enrichment_row(key, posts=officers)
                for key, officers in officers_by_company.items()
            ],
        )
    )


def test_network_risk_thresholds_are_five_and_ten_insolvencies(spark):
    links_df = flatten_appointments(
        make_df(
            spark,
            "officer_appointments",
            [make_officer_history(f"o{n}", n) for n in (0, 4, 5, 9, 10)],
        )
    )
    assert collect_sorted_rows(
        director_network_risk(links_df), "insolvent_companies", "classification"
    ) == [
        (4, "none"),
        (5, "network_risk_medium"),
        (9, "network_risk_medium"),
        (10, "network_risk_high"),
    ]


def test_officer_portfolio_counts_distinct_companies_across_statuses(spark):
    link_rows = [
        ("a", "1", "liquidation"),
        ("a", "1", "dissolved"),
        ("a", "2", "Liquidation"),
        ("b", None, "liquidation"),
    ]
    assert collect_sorted_rows(
        aggregate_officer_portfolios(make_df(spark, LINKS_SCHEMA, link_rows)).drop(
            "officer_name"
        )
    ) == [("a", 2, 1, 1, 1), ("b", 0, 0, 0, 0)]


def test_only_active_human_officers_propagate_network_risk(spark):
    officers_df = make_officers_df(
        spark,
        resigned=[
            make_officer_appointment("high", resigned_on="2020-01-01"),
            make_officer_appointment("clean"),
        ],
        corporate=[make_officer_appointment("high", "corporate-director")],
        no_role=[make_officer_appointment("high", None)],
        secretary=[
            make_officer_appointment("high", "secretary"),
            make_officer_appointment("medium"),
            make_officer_appointment("medium"),
        ],
    )
    histories_df = make_df(
        spark,
        "officer_appointments",
        [
            make_officer_history("high", 10),
            make_officer_history("medium", 5),
            make_officer_history("clean", 1),
        ],
    )
    flags_df = company_network_flag(
        officers_df, director_network_risk(flatten_appointments(histories_df))
    )
    assert collect_sorted_rows(flags_df) == [
        ("resigned", 0, 1, "clean"),
        ("secretary", 3, 10, "high"),
    ]


def test_turnover_counts_appointments_in_inclusive_365_day_lookback(spark):
    officers_df = make_officers_df(
        spark,
        inside=[
            make_officer_appointment(
                "a", appointed_on="2025-07-21", resigned_on="2099-01-01"
            )
        ],
        outside=[make_officer_appointment("a", appointed_on="2025-07-20")],
        repeated=[make_officer_appointment("a", appointed_on="2026-01-01")] * 3,
    )
    assert collect_sorted_rows(compute_officer_turnover(officers_df, AS_OF)) == [
        ("inside", 1, 1),
        ("outside", 0, 0),
        ("repeated", 3, 1),
    ]


def test_backtest_marks_first_flagged_month(spark):
    officers_df = make_officers_df(
        spark,
        late=[make_officer_appointment("a", appointed_on="2026-05-31")] * 3,
        early=[make_officer_appointment("a", resigned_on="2023-08-01")] * 3,
    )
    assert collect_sorted_rows(backtest_turnover_flag(officers_df, AS_OF)) == [
        ("early", date(2024, 7, 31), 3, False),
        ("late", date(2026, 5, 31), 3, True),
        ("late", date(2026, 6, 30), 3, False),
    ]


def test_risk_tier_thresholds_are_one_three_and_six(spark):
    rules = [replace(RULES[0], name=f"bit{bit}", weight=2**bit) for bit in range(3)]
    flags_df = spark.range(8).selectExpr(
        *(f"getbit(id, {bit}) = 1 AS bit{bit}" for bit in range(3))
    )
    expected_tiers = [
        "None",
        "Low",
        "Low",
        "Medium",
        "Medium",
        "Medium",
        "High",
        "High",
    ]
    assert collect_sorted_rows(
        risk_score(flags_df, rules), "risk_score", "risk_tier"
    ) == list(enumerate(expected_tiers))


def test_scores_register_without_enrichment(site):
    site.land(
        "companies_raw",
        [
            make_raw_company(
                "1", accounts_nextduedate="1/1/2026", confstmtnextduedate="1/1/2026"
            )
        ],
    )
    build.build_risk_fact(site.book())
    assert collect_sorted_rows(
        site.book()["fact_risk_flag"], "risk_score", "is_enriched", "is_ai_extracted"
    ) == [(5, False, False)]


def test_evidence_trail_lists_source_and_evidence_for_every_scored_flag(site):
    overdue_fields = {"accounts_nextduedate": "1/1/2026"}
    watched_sector_fields = {
        "siccode_sictext_1": "64999 - x",
        "incorporationdate": "21/07/2025",
    }
    all_flags_profile = {
        "company_status": "active-proposal-to-strike-off",
        "type": "dormant",
        "has_been_liquidated": True,
        "accounts": {
            "next_accounts": {"overdue": True},
            "last_accounts": {"type": "small"},
        },
        "confirmation_statement": {"overdue": "true", "next_due": "2026-02-02"},
    }
    site.land(
        "companies_raw",
        [
            make_raw_company("all", **watched_sector_fields),
            make_raw_company("filed", **overdue_fields),
            make_raw_company("silent", **overdue_fields),
            make_raw_company("new", **watched_sector_fields),
        ],
    )
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "all",
                all_flags_profile,
                [
                    make_officer_appointment(officer_id, appointed_on="2026-01-01")
                    for officer_id in "cba"
                ],
            ),
            make_enrichment_row(
                "filed",
                {
                    "accounts": {
                        "next_accounts": {"overdue": False},
                        "last_accounts": {"type": "dormant"},
                    }
                },
            ),
            make_enrichment_row("silent"),
        ],
    )
    site.land(
        "officer_appointments",
        [
            make_officer_history("a", 5),
            make_officer_history("b", 10),
            make_officer_history("c", 10),
        ],
    )
    site.land("accounts_pdfs", [{"company_number": "all", "pdf_bytes": b"%PDF"}])
    site.land(
        "model_calls", [make_model_call(1, "all", make_model_reply(True, "quote"))]
    )

    book = site.book()
    fact_df = book["fact_risk_flag"]
    assert collect_sorted_rows(fact_df, "company_number", "risk_score") == [
        ("all", 27),
        ("filed", 0),
        ("new", 1),
        ("silent", 3),
    ]
    assert collect_sorted_rows(build_evidence_trail(load_risk_signals(book))) == [
        ("all", "f_accounts_overdue", 3, "live", None),
        ("all", "f_auditor_resignation", 3, "accounts", "quote"),
        ("all", "f_conf_stmt_overdue", 2, "live", "2026-02-02"),
        ("all", "f_dormant", 2, "live", "dormant"),
        ("all", "f_going_concern", 3, "accounts", "quote"),
        ("all", "f_insolvency_history", 3, "live", "has_been_liquidated"),
        ("all", "f_network_risk_high", 3, "history", "b"),
        ("all", "f_new_watched_sector", 1, "register", "2025-07-21"),
        ("all", "f_officer_turnover", 2, "live", "3"),
        ("all", "f_related_party", 2, "accounts", "quote"),
        ("all", "f_strike_off", 3, "live", "active-proposal-to-strike-off"),
        ("new", "f_new_watched_sector", 1, "register", "2025-07-21"),
        ("silent", "f_accounts_overdue", 3, "register", "2026-01-01"),
    ]

    new_company_df = fact_df.filter("company_number = 'new'")
    assert collect_sorted_rows(reports.unpivot_flags(new_company_df)) == []
    assert collect_sorted_rows(
        reports.unpivot_flags(new_company_df, all_flags=True), "flag_severity"
    ) == [("Low",)]

    custom_rule = replace(
        RULES_BY_NAME["f_dormant"], fires="last_accounts_type = 'dormant'"
    )
    assert collect_sorted_rows(
        compute_risk_flags(load_risk_signals(book), [custom_rule]).filter("f_dormant"),
        "company_number",
    ) == [("filed",)]


def test_company_with_high_and_medium_risk_officers_counts_only_as_high(spark):
    profile_df = make_df(
        spark, PROFILE_SCHEMA, [("high", 10, 10, 0, 10), ("medium", 5, 5, 0, 5)]
    )
    comparison_df = calibration.company_rule_comparison(
        make_officers_df(
            spark,
            both=[make_officer_appointment("high"), make_officer_appointment("medium")],
        ),
        profile_df,
    )
    assert collect_sorted_rows(comparison_df) == [(1, 1, 1, 0, 1)]


def test_inflated_directors_are_ranked_by_rounded_ratio(spark):
    profile_df = make_df(
        spark,
        PROFILE_SCHEMA,
        [("a", 23, 20, 3, 23), ("b", 31, 25, 6, 31), ("c", 99, 0, 99, 99)],
    )
    ranked_df = calibration.top_inflated_directors(profile_df)
    assert collect_sorted_rows(
        ranked_df, "position", "officer_id", "adverse_to_insolvent_x"
    ) == [(1, "a", 1.2), (2, "b", 1.2)]


def test_calibration_returns_zero_counts_for_empty_input(spark):
    officers_df = make_officers_df(spark)
    profile_df = make_df(spark, PROFILE_SCHEMA, [])
    assert collect_sorted_rows(
        calibration.rule_comparison(officers_df, profile_df, profile_df)
    ) == [(0, 0, 0, 0, None, *[0] * 10)]
    sweep_rows = collect_sorted_rows(
        calibration.threshold_sweep(officers_df, profile_df)
    )
    assert [row[3:] for row in sweep_rows] == [(0, 0, 0, 0)] * 160
