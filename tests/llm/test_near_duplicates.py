import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firmwatch.llm import queries, statements
from firmwatch.llm.minhash import Banding, compute_shingle_sets, compute_signatures
from firmwatch.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from firmwatch.llm.stars import find_connected_components
from tests.llm.support import run_reference_sql, make_documents_df, make_random_text
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def find_min_reachable_nodes(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def test_finds_connected_components_of_chains_and_hubs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:398]),
        tuple(nodes[398:]),
    ]
    degenerate_edges = [(7000, 7000), (7001, None), edges[0][::-1]]
    expected = sorted(
        item
        for item in find_min_reachable_nodes(nodes, edges).items()
        if item[0] != item[1]
    )
    assert (
        collect_sorted_rows(
            find_connected_components(
                make_df(spark, "one BIGINT, other BIGINT", edges + degenerate_edges)
            )
        )
        == expected
    )


def test_minhash_agreement_estimates_jaccard_similarity():
    word_lists = [make_random_text(seed, 100).split() for seed in range(300)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:90], words[10:])
    ]
    banding = Banding.finding(0.8, 1e-4)
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 1), banding.bands
    )
    agreement = (signatures[::2].view(np.uint8) == signatures[1::2].view(np.uint8)).sum(
        axis=1
    )
    assert agreement.mean() / (8 * banding.bands) == pytest.approx(0.8, abs=0.01)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        0.8**8, abs=0.015
    )
    assert agreement.min() >= banding.least_agreement > 0.7 * 8 * banding.bands
    assert (1 - 0.8**8) ** banding.bands <= 1e-4


def test_similarity_threshold_is_exact_and_inclusive(spark):
    words_a = make_random_text(1, 102).split()
    words_b = make_random_text(2, 102).split()
    texts = [words_a, words_a[:87], words_b, words_b[:86]]
    actual = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        shingle_words=3,
        similarity=0.85,
    )
    assert collect_sorted_rows(actual) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]


def test_finds_all_matches_in_large_lsh_buckets(spark):
    rng = random.Random(3)
    base_words = make_random_text(3, 60).split()
    texts = []
    for _ in range(150):
        edit_positions = set(rng.sample(range(60), rng.randint(1, 7)))
        texts.append(
            [
                f"edit{i}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            ]
        )
    word_sets = list(map(set, texts))
    pairs = combinations(range(150), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 10 * len(word_sets[a] & word_sets[b]) >= 9 * len(word_sets[a] | word_sets[b])
    ]
    expected = find_min_reachable_nodes(range(150), edges)
    assert 20 < len(set(expected.values())) < 130

    corpus = make_documents_df(spark, enumerate(map(" ".join, texts)))
    actual = find_near_duplicate_groups(
        corpus, shingle_words=1, similarity=0.9, miss_probability=1e-6, block_places=4
    )
    assert dict(collect_sorted_rows(actual, "doc_id", "component_id")) == expected


def test_groups_edge_case_rows(spark):
    long_text = make_random_text(5, 120_000)
    rows = [
        (None, "two words"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\twords"),
        (4, "Two\twords"),
        (5, "two words"),
    ]
    rows += [
        (6, "two"),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
        (11, "two"),
        (11, "é"),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == [
        (None, 1, None, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 6, False),
        (9, 119_996, 9, True),
        (10, 119_997, 9, False),
        *[(11, 1, 6, False)] * 2,
    ]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    corpus = make_documents_df(
        spark,
        [
            (2, "same"),
            (1, "same", "en"),
            (1, "same", "en"),
            (3, None),
            (None, "nameless"),
        ],
    )
    deduplicated_df = remove_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "lang", "kept") == [
        (1, "en", "extra"),
        (3, None, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_root):
    actual = queries.near_duplicate_components(
        spark, str(data_root / "sf0.01")
    ).toArrow()
    expected = run_reference_sql(
        data_root / "sf0.01", statements.NEAR_DUPLICATE_COMPONENTS
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
