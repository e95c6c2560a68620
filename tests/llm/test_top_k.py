import numpy as np
import pytest
from pyspark.sql import functions as F

from firmwatch.llm import queries, statements
from firmwatch.llm.top_k import quantize, top_k_by_inner_product
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id BIGINT, vector ARRAY<BIGINT>", rows)
    )


@pytest.mark.parametrize("largest", [1, 40, 10**5, 10**8])
def test_top_k_is_exact_at_any_magnitude(spark, largest):
    matrix = np.random.default_rng(largest).integers(-largest, largest + 1, (3000, 21))
    matrix[::3] = matrix[0]
    candidates_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    query_df = candidates_df.filter("vec_id % 50 = 0")
    result_df = top_k_by_inner_product(
        query_df, candidates_df, 5, query_block=25, candidate_block=1100
    )

    expected = []
    for query_id in range(0, len(matrix), 50):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert collect_sorted_rows(result_df) == expected


def test_top_k_deduplicates_and_skips_invalid_vectors(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**40, 0]),
    ]
    query_df = make_vectors_df(spark, [(1, [2, 1]), (4, None)])
    assert collect_sorted_rows(
        top_k_by_inner_product(query_df, make_vectors_df(spark, rows), 9)
    ) == [(1, 1, 3, 0), (1, 2, 2, -6)]
    assert collect_sorted_rows(
        top_k_by_inner_product(
            query_df, make_vectors_df(spark, rows), 1, skip_own_id=False
        )
    ) == [(1, 1, 1, 5)]
    assert (
        collect_sorted_rows(
            top_k_by_inner_product(query_df, make_vectors_df(spark, []), 3)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            top_k_by_inner_product(make_vectors_df(spark, []), query_df, 3)
        )
        == []
    )


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    floats_df = make_df(
        spark,
        "vector ARRAY<FLOAT>",
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
    )
    assert collect_sorted_rows(floats_df.select(quantize(F.col("vector"), 64))) == [
        ([32, -1, None, None, None, None],)
    ]


def test_nearest_embeddings_matches_reference_sql(spark, data_root):
    actual = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).toArrow()
    expected = run_reference_sql(data_root / "sf0.1", statements.NEAREST_EMBEDDINGS)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
