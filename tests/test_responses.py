import json
import random

import pytest

from firmwatch.operators.chains import follow_pagination_chains
from firmwatch.operators.histories import count_history_items, stitch_pages
from firmwatch.operators.responses import triage_responses
from firmwatch.operators.worklists import draw_seeded_sample
from firmwatch.plans import ingest
from tests.support import (
    make_enrichment_row,
    make_df,
    timestamp_at_minute,
    make_appointments_page,
    make_officer_appointment,
    make_raw_company,
    make_api_response,
    collect_sorted_rows,
)


def test_triage_deduplicates_and_uses_latest_response(spark):
    responses = [
        make_api_response(1, "a", "profile", status=429),
        make_api_response(1, "a", "profile", status=429),
        make_api_response(2, "a", "profile", "{}", start=0),
        make_api_response(3, "A", "profile", "{}", at=9),
        make_api_response(4, "A", "profile", "{} and more", at=9),
        make_api_response(5, "b", "profile", status=404, at=9),
        make_api_response(6, "b", "profile", "{}", at=1),
        make_api_response(7, "c", "profile", status=None),
        make_api_response(8, "d", "profile", status=429),
    ]
    outcomes_df = triage_responses(make_df(spark, "api_responses", responses))
    assert collect_sorted_rows(
        outcomes_df,
        "request_key",
        "outcome",
        "response_id",
        "body",
        "responses",
        "throttled",
    ) == [
        ("A", "failed", 4, None, 2, 0),
        ("a", "ok", 2, "{}", 2, 1),
        ("b", "absent", 5, None, 2, 0),
        ("c", "failed", 7, None, 1, 0),
        ("d", "retry", 8, None, 1, 1),
    ]


def make_company_responses(first_response_id, company_number, profile_status=200):
    return [
        make_api_response(
            first_response_id, company_number, "profile", "{}", profile_status
        ),
        make_api_response(first_response_id + 1, company_number, "officers", "{}"),
        make_api_response(
            first_response_id + 2, company_number, "filing_history", "{}"
        ),
    ]


def test_enrichment_stores_complete_companies_and_leaves_others_pending(site):
    site.land("companies_raw", [make_raw_company(number) for number in "123456"])
    site.land("sample_targets", [(number,) for number in [*"112345", None, "9"]])
    profile_statuses = {"1": 200, "2": 404, "3": 500, "4": 429, "6": 200, "9": 200}
    site.land(
        "api_responses",
        [
            row
            for key, status in profile_statuses.items()
            for row in make_company_responses(10 * int(key), key, status)
        ],
    )

    ingest.enrich_companies(site.book(), limit=1)
    assert collect_sorted_rows(site.book()["company_enrichment"], "company_number") == [
        ("1",)
    ]

    site.land("api_responses", make_company_responses(100, "1", 404))
    ingest.enrich_companies(site.book())
    assert collect_sorted_rows(
        site.book()["company_enrichment"], "company_number", "profile", "fetched_at"
    ) == [
        ("1", "{}", timestamp_at_minute(12)),
        ("2", "null", timestamp_at_minute(22)),
    ]
    assert collect_sorted_rows(site.book()["skipped_companies"]) == [
        ("3", "profile: failed"),
        ("4", "profile: retry"),
        ("5", "profile: not_landed"),
    ]


def test_merge_replaces_only_strictly_older_rows_and_is_idempotent(site):
    site.land(
        "company_enrichment",
        [
            make_enrichment_row("1", {"old": 1}, at=11),
            make_enrichment_row("2", {"old": 1}, at=22),
        ],
    )
    site.land(
        "api_responses",
        [row for key in "123" for row in make_company_responses(10 * int(key), key)],
    )
    for _ in range(2):
        ingest.merge_enrichment(site.book())
        merged_rows = collect_sorted_rows(
            site.book()["company_enrichment"], "company_number", "profile"
        )
        assert merged_rows == [("1", "{}"), ("2", '{"old": 1}'), ("3", "{}")]


def test_smaller_seeded_sample_is_prefix_of_larger_sample(spark):
    numbers_df = make_df(
        spark, "number STRING", [(f"{n:08d}",) for n in [*range(1, 11), 5]] + [(None,)]
    )
    small_sample, large_sample = (
        collect_sorted_rows(
            draw_seeded_sample(numbers_df, "number", "test-seed", size),
            "position",
            "company_number",
        )
        for size in (3, 99)
    )
    assert (
        small_sample
        == large_sample[:3]
        == [(1, "00000005"), (2, "00000007"), (3, "00000003")]
    )
    assert len(large_sample) == 10


@pytest.mark.parametrize("block_offsets", [1, 4, 1000])
def test_pagination_chains_match_sequential_traversal(spark, block_offsets):
    rng = random.Random(block_offsets)
    pages, expected = [], []
    for officer_id in map(str, range(60)):
        offsets = [offset for offset in range(-2, 40) if rng.random() < 0.93]
        next_offsets = {
            offset: (
                None if rng.random() < 0.03 else offset + rng.choice([1, 1, 2, 3, 9])
            )
            for offset in offsets
        }
        pages += [(officer_id, *edge) for edge in next_offsets.items()]
        visited, offset = [], 0
        while offset in next_offsets:
            visited.append(offset)
            offset = next_offsets[offset]
        expected += [(officer_id, offset, 0, visited[-1]) for offset in visited]

    rng.shuffle(pages)
    chains_df = follow_pagination_chains(
        make_df(spark, "officer_id STRING, start_index INT, next_index BIGINT", pages),
        block_offsets,
    )
    chain_bounds_df = chains_df.selectExpr(
        "officer_id",
        "start_index",
        "first_page.start_index AS first",
        "last_page.start_index AS last",
    )
    assert collect_sorted_rows(chain_bounds_df) == sorted(expected)


def make_paginated_responses():
    requests = [
        ("whole", 4, make_appointments_page("e", 5), 200),
        ("whole", 0, make_appointments_page("ab", 5), 200),
        ("whole", 2, make_appointments_page("cd", "5"), 200),
        ("whole", 5, None, 500),
        ("gap", 0, make_appointments_page("ab", 5), 200),
        ("gap", 4, make_appointments_page("e", 5), 200),
        ("short", 0, make_appointments_page("a", 4), 200),
        ("short", 2, make_appointments_page("xx", 4), 200),
        ("short", 1, make_appointments_page("bc", 4), 200),
        ("short", 3, None, 404),
        ("no total", 0, make_appointments_page("a"), 200),
        ("no total", 1, make_appointments_page("x"), 200),
        ("throttled", 0, make_appointments_page("ab", 5), 200),
        ("throttled", 2, None, 429),
        ("unknown", None, None, 404),
        ("headless", 2, make_appointments_page("x", 3), 200),
    ]
    return [
        make_api_response(response_id, key, "appointments", body, status, start_index)
        for response_id, (key, start_index, body, status) in enumerate(requests)
    ]


def test_pages_are_stitched_up_to_first_gap(spark):
    stitched_rows = collect_sorted_rows(
        stitch_pages(make_df(spark, "api_responses", make_paginated_responses() * 2)),
        "officer_id",
        "position",
        "linked_company_number",
    )
    expected_histories = {
        "gap": "ab",
        "no total": "a",
        "short": "abc",
        "whole": "abcde",
    }
    assert stitched_rows == [
        (officer_id, position, company)
        for officer_id, companies in expected_histories.items()
        for position, company in enumerate(companies, 1)
    ]


def test_store_histories_persists_pages_and_reports_problems(site):
    site.land("api_responses", make_paginated_responses())
    site.land("sample_targets", [("1",)])
    site.land(
        "company_enrichment",
        [
            make_enrichment_row(
                "1",
                posts=[
                    make_officer_appointment(row["request_key"])
                    for row in make_paginated_responses()
                ],
            )
        ],
    )
    ingest.store_histories(site.book(), limit=1)
    ingest.store_histories(site.book())

    book = site.book()
    assert collect_sorted_rows(
        count_history_items(book["officer_appointments"]).drop("officer_name")
    ) == [
        ("gap", 5, 2, False),
        ("no total", None, 1, True),
        ("short", 4, 3, False),
        ("unknown", None, 0, True),
        ("whole", 5, 5, True),
    ]
    stored_pages = collect_sorted_rows(
        book["officer_appointments"].filter("officer_id = 'whole'"),
        "start_index",
        "appointments",
    )
    assert [json.loads(body) for _, body in stored_pages] == [
        make_appointments_page("ab", 5),
        make_appointments_page("cd", "5"),
        make_appointments_page("e", 5),
    ]
    assert collect_sorted_rows(book["history_problems"]) == [
        ("headless", "not_landed", 0),
        ("short", "incomplete", 3),
        ("throttled", "retry", 2),
    ]
