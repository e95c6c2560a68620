import random

import pytest

from firmwatch.llm import queries, statements
from firmwatch.llm.decontamination import find_benchmark_overlaps, remove_contaminated
from tests.llm.support import (
    run_reference_sql,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def items(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id BIGINT, text STRING", rows))


@pytest.mark.parametrize("session, gram_words", [("spark", 8), ("strained", 3)])
def test_finds_all_overlaps_in_highly_repetitive_text(request, session, gram_words):
    spark = request.getfixturevalue(session)
    rng = random.Random(gram_words)
    texts = [rng.choices("ab", k=rng.randint(0, 80)) for _ in range(200)] + [["a"] * 40]
    benchmark = [
        rng.choices("ab", k=length) for length in (7, 8, 12, 13, 14, 30, 60, 60, 60)
    ] + [["a"] * 15]

    expected = []
    for doc_id, words in enumerate(texts):
        hit_positions, matched_ids = set(), set()
        for item_id, item in enumerate(benchmark, 5):
            width = min(len(item), 13)
            ngrams = [item[i : i + width] for i in range(len(item) - width + 1)]
            for start in (
                i for i in range(len(words)) if words[i : i + width] in ngrams
            ):
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
        expected.append((doc_id, len(words), len(hit_positions), sorted(matched_ids)))

    corpus = enumerate(map(" ".join, texts))
    benchmark = enumerate(map(" ".join, benchmark), 5)
    overlaps = find_benchmark_overlaps(
        make_documents_df(spark, corpus), items(spark, benchmark), gram_words=gram_words
    )
    assert (
        collect_sorted_rows(overlaps, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    passage = make_random_text(0, 13)
    rows = [
        (1, f"{make_random_text(1, 247)} {passage.upper().replace(' ', ', ')}"),
        (2, f"{make_random_text(2, 248)} {passage}"),
        (3, passage.rsplit(" ", 1)[0]),
        (4, f"{passage} gap {passage} {passage}"),
    ]
    actual = (
        find_benchmark_overlaps(
            make_documents_df(spark, rows), items(spark, [(1, passage)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(list(map(tuple, row.spans)), row.contaminated) for row in actual] == [
        ([(247, 260)], True),
        ([(248, 261)], False),
        ([], False),
        ([(0, 13), (14, 40)], True),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark = items(
        spark,
        [
            (10, "red fox"),
            (10, "red fox"),
            (9, "fox"),
            (None, "hen"),
            (3, None),
            (4, "?!"),
        ],
    )
    rows = [
        (None, "a hen"),
        (None, "a cat"),
        (1, None),
        (2, ""),
        (3, "red fox"),
        (3, "red fox"),
        (3, "RED É"),
    ]
    corpus = make_documents_df(
        spark, [*rows, (4, make_random_text(4, 200_000) + " fox")]
    )
    assert collect_sorted_rows(
        find_benchmark_overlaps(corpus, benchmark).drop("spans")
    ) == [
        (None, 2, 0, [], False),
        (None, 2, 1, [], True),
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        (3, 2, 0, [], False),
        *[(3, 2, 2, ["10", "9"], True)] * 2,
        (4, 200_001, 1, ["9"], False),
    ]
    clean_df = remove_contaminated(corpus, benchmark)
    assert clean_df.columns == corpus.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(None,), (1,), (2,), (3,), (4,)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert collect_sorted_rows(
        find_benchmark_overlaps(
            make_documents_df(spark, [(1, "text")]), items(spark, [])
        )
    ) == [(1, 1, 0, [], [], False)]
    assert (
        find_benchmark_overlaps(
            make_documents_df(spark, []), items(spark, [(1, "text")])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_root):
    actual = queries.benchmark_contamination(spark, str(data_root / "sf0.01")).toArrow()
    expected = run_reference_sql(
        data_root / "sf0.01", statements.BENCHMARK_CONTAMINATION
    )
    assert actual.schema.types == expected.schema.types and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(actual, expected)
