import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmwatch.llm import queries
from firmwatch.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    replicate_documents,
)
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import get_executed_plan, collect_sorted_rows


def test_redistributes_excess_from_capped_source(spark):
    sizes = {"B": 10, "a": 100, "é": 590, None: 300}
    rows = [
        (doc_id, "w\t" * size, None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    mix = mix_sources(make_documents_df(spark, rows), cyclic_weights([5, 2, 1]))
    assert collect_sorted_rows(mix, "doc_id", "source_size", "target", "copies") == [
        (0, 10, 30.0, 3),
        (1, 100, 242.5, 2),
        (2, 590, 121.25, 0),
        (3, 300, 606.25, 2),
    ]
    assert (
        collect_sorted_rows(replicate_documents(mix), "doc_id")
        == [(0,)] * 3 + [(1,)] * 2 + [(3,)] * 2
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(mix))


def test_assigns_copy_counts_to_edge_case_rows(strained):
    rows = [
        (None, "a\xa0b c", None, "x"),
        (1, None, None, "x"),
        (2, " \n", None, "empty"),
        (3, "one", None, "x"),
        (3, "one", None, "x"),
        (4, "w " * 300_000, None, "unwanted"),
    ]
    mix = mix_sources(
        make_documents_df(strained, rows), named_weights({"x": 1, "empty": 1})
    )
    assert collect_sorted_rows(mix, "doc_id", "size", "copies") == [
        (None, 2, 3),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 3),
        (3, 1, 3),
        (4, 300_000, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents_df(spark, []), cyclic_weights([1])).count() == 0


def test_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    corpus = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source", "id % 3 AS merit"
    )
    mix = mix_sources(
        corpus, cyclic_weights([1]), share=0.4, priority=lambda size: F.col("merit")
    ).toPandas()
    assert mix.copies.sum() == 12_000
    means_by_priority = mix.groupby("merit")[["inclusion_probability", "copies"]].mean()
    assert means_by_priority.inclusion_probability.tolist() == pytest.approx(
        [0, 0.4, 0.8]
    )
    assert means_by_priority.copies.tolist() == pytest.approx([0, 0.4, 0.8], abs=0.015)


def test_mix_matches_reference_pareto_sample_and_meets_targets(spark, data_root):
    data_dir = data_root / "sf0.01"
    corpus = queries.read_table(spark, str(data_dir), "documents")
    hashes = corpus.selectExpr("doc_id", "xxhash64(0, doc_id, text) AS hash")
    mix = pd.merge(
        queries.source_mix(spark, str(data_dir)).toPandas(), hashes.toPandas()
    )
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(data_dir, "documents")
    }
    assert dict(zip(mix.doc_id, mix["size"])) == sizes
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        sum(sizes.values())
    )

    uniform = mix["hash"].to_numpy().view("uint64") / 2.0**64
    probability = mix.inclusion_probability
    mix["pareto"] = (uniform / (1 - uniform)) / (probability / (1 - probability))
    for _, group in mix.sort_values("pareto").groupby("source"):
        full_copies, quota = divmod(group.target.iloc[0], group["size"].sum())
        is_sampled = group["size"].cumsum() - group["size"] / 2 <= quota
        assert group.copies.tolist() == (full_copies + is_sampled).tolist()
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2
