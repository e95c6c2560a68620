import random
import re

from firmwatch.llm import queries
from firmwatch.llm.licenses import scan_licenses
from firmwatch.llm.notices import build_notice_templates
from tests.llm.support import (
    make_documents_df,
    make_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df, collect_sorted_rows


def make_templates_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "license STRING, text STRING, category STRING", rows)
    )


def test_banded_retrieval_matches_exact_scan(strained):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(0)
    notices = {
        f"L{length}": make_random_text(length, length).split()
        for length in (3, 4, 7, 12, 19, 34, 35, 120)
    }
    rows, expected = [], []
    for doc_id in range(400):
        name, notice = rng.choice(list(notices.items()))
        corrupted = [word if rng.random() > 0.05 else "other" for word in notice]
        rows.append(
            (
                doc_id,
                f"{make_random_text(1000 + doc_id, doc_id)} {' '.join(corrupted)} {make_random_text(2000 + doc_id, 9)}",
            )
        )
        is_contained = 5 * len(
            get_shingles(corrupted) & get_shingles(notice)
        ) >= 4 * len(get_shingles(notice))
        expected.append((doc_id, [name] if is_contained else []))
    templates = make_templates_df(
        strained, [(name, " ".join(words)) for name, words in notices.items()]
    )
    actual = scan_licenses(make_documents_df(strained, rows), templates)
    assert collect_sorted_rows(actual, "doc_id", "licenses") == expected
    assert 200 < sum(bool(names) for _, names in expected) < 380


def test_overlapping_notices_resolve_to_best_matching_version(spark):
    rows = [
        (
            1,
            "It is licensed under the GNU General\nPublic License (version 3). Code: released under the MIT License.",
        ),
        (2, "// SPDX-License-Identifier: CC-BY-NC-SA-4.0"),
        (
            3,
            "We asked which license the general public is under, and all of the rights.",
        ),
    ]
    scanned = scan_licenses(
        make_documents_df(spark, rows), build_notice_templates(spark)
    )
    first, second, third = scanned.orderBy("doc_id").collect()
    assert list(map(tuple, first.matches)) == [
        ("GPL-3.0", "copyleft", 1.0, 2, 11),
        ("MIT", "permissive", 1.0, 12, 17),
    ]
    assert (second.licenses, second.categories, third.licenses) == (
        ["CC-BY-NC-SA-4.0"],
        ["non-commercial"],
        [],
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(scanned))


def test_handles_edge_case_documents_and_templates(spark):
    notice = "yours to keep"
    invalid_templates = [(None, "a b c"), ("C", "a b"), ("D", None)]
    templates = make_templates_df(
        spark, [("A", notice), ("A", notice), ("B", notice, "free"), *invalid_templates]
    )
    rows = [
        (None, notice),
        (None, "a b c"),
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (3, "other"),
    ]
    rows.append((4, f"{make_random_text(4, 200_000)} {notice}"))
    expected_match = (["A", "B"], ["free"])
    assert collect_sorted_rows(
        scan_licenses(make_documents_df(spark, rows), templates).drop("matches")
    ) == [
        (None, [], []),
        (None, *expected_match),
        (1, [], []),
        (2, [], []),
        (3, [], []),
        *[(3, *expected_match)] * 2,
        (4, *expected_match),
    ]


def test_handles_empty_corpus_or_templates(spark):
    assert collect_sorted_rows(
        scan_licenses(
            make_documents_df(spark, [(1, "a b c")]), make_templates_df(spark, [])
        )
    ) == [(1, [], [], [])]
    assert (
        scan_licenses(
            make_documents_df(spark, []), make_templates_df(spark, [("A", "a b c")])
        ).count()
        == 0
    )


def test_finds_all_corpus_notices_without_false_positives(spark, data_root):
    phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    rows = read_table_rows(data_root / "sf0.01", "documents")
    texts = {row["doc_id"]: re.sub(r"\W+", " ", row["text"].lower()) for row in rows}
    expected = {
        doc_id: [name for name, phrase in phrases.items() if phrase in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                queries.license_notices(spark, str(data_root / "sf0.01")),
                "doc_id",
                "licenses",
            )
        )
        == expected
    )
