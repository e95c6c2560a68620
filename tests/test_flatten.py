from datetime import date

from firmwatch.operators.documents import latest_accounts
from firmwatch.operators.flatten import (
    flatten_filings,
    flatten_officers,
    flatten_profiles,
)
from firmwatch.plans import build
from tests.support import (
    make_enrichment_row,
    make_filing,
    make_df,
    make_officer_appointment,
    make_raw_company,
    collect_sorted_rows,
)


def test_json_null_or_malformed_profile_counts_as_enriched(spark):
    # The payloads of companies 2 and 4 are deliberately malformed.
    enrichment_rows = [
        ("1", "null", '{"total_results": "36", "items_per_page": 35}'),
        ("2", '{"company_status": "act', None),
        ("3", None, "{}"),
        (
            "4",
            '{"accounts": "none", "company_status": "active", "has_charges": "true"}',
            '{"total_results": 1}',
        ),
    ]
    profiles_df = flatten_profiles(
        make_df(spark, "company_enrichment", enrichment_rows)
    )
    assert collect_sorted_rows(
        profiles_df,
        "company_number",
        "live_status",
        "has_charges",
        "officers_truncated",
    ) == [
        ("1", None, None, True),
        ("2", None, None, None),
        ("4", "active", True, None),
    ]


def test_flatten_officers_returns_one_row_per_appointment(spark):
    appointments = [
        make_officer_appointment(
            "a",
            appointed_before="1991-01-01",
            is_pre_1992_appointment="true",
            resigned_on=None,
        ),
        make_officer_appointment(
            "b", "corporate-secretary", appointed_on="2020-01-01", resigned_on="unknown"
        ),
        make_officer_appointment(None, None),
    ]
    rows_without_items = [
        ("2", None, payload)
        for payload in ("{}", '{"items": {}}', '{"items": []}', "null", None)
    ]
    officers_df = flatten_officers(
        make_df(
            spark,
            "company_enrichment",
            [make_enrichment_row("1", posts=appointments), *rows_without_items],
        )
    )
    columns = (
        "officer_id",
        "is_corporate",
        "appointed_effective",
        "resigned_on",
        "is_active_officer",
        "is_pre_1992",
    )
    assert collect_sorted_rows(officers_df, *columns) == [
        (None, None, None, None, True, False),
        ("a", False, date(1991, 1, 1), None, True, True),
        ("b", True, date(2020, 1, 1), None, False, False),
    ]


def test_nested_filing_value_is_preserved_as_json_string(spark):
    enrichment_rows = [
        make_enrichment_row(
            "1",
            filings=[make_filing("someday", None, subcategory=["a", {"z": 1, "b": 2}])]
            * 2,
        )
    ]
    filings_df = flatten_filings(make_df(spark, "company_enrichment", enrichment_rows))
    assert (
        collect_sorted_rows(filings_df, "filing_date", "filing_subcategory")
        == [(None, '["a",{"z":1,"b":2}]')] * 2
    )


def test_latest_accounts_require_document_link_and_rank_null_dates_first(spark):
    enrichment_rows = [
        make_enrichment_row(
            "1",
            filings=[
                make_filing("2026-01-01", None),
                make_filing("2024-01-01", "a"),
                make_filing("2025-01-01", "b"),
            ],
        ),
        make_enrichment_row(
            "2",
            filings=[
                make_filing("2026-01-01", "a"),
                make_filing(None, "b"),
                make_filing(None, "a", category="other"),
            ],
        ),
        make_enrichment_row(
            "3",
            filings=[
                make_filing("2026-01-01", "b"),
                make_filing("2026-01-01", "a"),
                make_filing("2026-01-01", "a", description="z"),
            ],
        ),
    ]
    assert collect_sorted_rows(
        latest_accounts(make_df(spark, "company_enrichment", enrichment_rows))
    ) == [
        ("1", date(2025, 1, 1), None, "b"),
        ("2", None, None, "b"),
        ("3", date(2026, 1, 1), "z", "a"),
    ]


def test_cleaning_losses_count_invalid_keys_and_unparseable_values(site):
    site.land(
        "companies_raw",
        [
            make_raw_company("1", incorporationdate="N/A"),
            make_raw_company("2"),
            make_raw_company("2"),
            make_raw_company(None),
        ],
    )
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "1",
                {"has_charges": "maybe"},
                [make_officer_appointment("a", resigned_on="unknown")] * 2,
            )
        ],
    )
    build.build_silver(site.book())
    assert collect_sorted_rows(site.book()["cleaning_losses"]) == [
        ("companies", "company_number", "null_key", 1),
        ("companies", "company_number", "repeated_key", 1),
        ("companies", "incorporation_date", "unreadable_value", 1),
        ("company_live", "has_charges", "unreadable_value", 1),
        ("officers", "resigned_on", "unreadable_value", 2),
    ]
