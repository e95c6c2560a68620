"""Test sketch-based approximate aggregations against exact results."""

import pytest

from firmwatch.operators.flatten import flatten_officers
from firmwatch.operators.sketches import estimate_sector_reach
from firmwatch.queries import network, reporting
from firmwatch.queries.statements import build_statement
from tests.support import (
    LINKS_SCHEMA,
    make_enrichment_row,
    make_df,
    make_officer_appointment,
    collect_sorted_rows,
    run_sql,
)


def test_sector_reach_is_within_five_percent(spark, data_root):
    exact = run_sql(
        data_root / "sf0.1",
        f"""SELECT coalesce(sic_code, '(all)'), count(DISTINCT company_number), count(DISTINCT officer_id),
                   count(DISTINCT company)
            FROM ({build_statement("human_rows")})
            JOIN ({build_statement("clean_companies")}) USING (company_number)
            LEFT JOIN ({build_statement("company_links")}) USING (officer_id)
            WHERE officer_id IS NOT NULL AND sic_code IS NOT NULL
            GROUP BY ROLLUP (sic_code)""",
    )
    assert collect_sorted_rows(
        network.approx_sector_reach(spark, str(data_root / "sf0.1"))
    ) == [
        (
            sector,
            company_count,
            *(
                pytest.approx(count, rel=0.05, abs=2 if count else 0)
                for count in distinct_counts
            ),
        )
        for sector, company_count, *distinct_counts in collect_sorted_rows(exact)
    ]


def test_sector_without_officer_histories_has_zero_reach(spark):
    companies_df = make_df(
        spark,
        "company_number STRING, sic_code STRING",
        [("1", "x"), ("2", "y"), ("3", "z"), ("4", None)],
    )
    enrichment_rows = [
        make_enrichment_row(
            company_number, posts=[make_officer_appointment(officer_id)]
        )
        for company_number, officer_id in zip("1234", "aabc")
    ]
    links_df = make_df(
        spark,
        LINKS_SCHEMA,
        [("a", "8"), ("a", "9"), ("a", "9"), ("b", None), ("c", "7")],
    )
    assert collect_sorted_rows(
        estimate_sector_reach(
            companies_df,
            flatten_officers(make_df(spark, "company_enrichment", enrichment_rows)),
            links_df,
        )
    ) == [
        ("(all)", 3, 2, 2),
        ("x", 1, 1, 2),
        ("y", 1, 1, 2),
        ("z", 1, 1, 0),
    ]


def test_overdue_quantiles_are_within_rank_error_tolerance(spark, data_root):
    exact = run_sql(
        data_root / "sf0.1",
        f"""SELECT if(grouping(sic_code) = 1, '(all)', coalesce(sic_code, '(none)')),
                   list_sort(list(DATE '2026-07-21' - accounts_next_due))
            FROM ({build_statement("clean_companies")})
            WHERE accounts_overdue
            GROUP BY ROLLUP (sic_code)""",
    )
    estimates = collect_sorted_rows(
        reporting.approx_overdue_quantiles(spark, str(data_root / "sf0.1"))
    )
    for (expected_sector, sorted_days), (
        sector,
        company_count,
        *quantiles,
        max_days,
    ) in zip(collect_sorted_rows(exact), estimates, strict=True):
        assert (sector, company_count, max_days) == (
            expected_sector,
            len(sorted_days),
            sorted_days[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            rank_errors = [
                abs(rank - probability * len(sorted_days))
                for rank, days in enumerate(sorted_days, 1)
                if days == estimate
            ]
            assert min(rank_errors) <= 0.01 * len(sorted_days) + 1
