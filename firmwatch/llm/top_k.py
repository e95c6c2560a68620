"""Exact top-k search by inner product, with columnar branch-and-bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks, and each task processes one block of each (a tile), so
neither side is ever collected or broadcast. A task stores its candidates in a columnar layout and accumulates scores
one block of dimensions at a time. By Cauchy-Schwarz, the remaining dimensions can add at most the product of the two
vectors' remaining norms. A pair whose upper bound cannot exceed the query's current k-th best score is pruned, and
the remaining pairs are compacted so that later dimensions are read only for them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from firmwatch.llm.arrays import get_list_buffers
from firmwatch.llm.frames import checkpoint_and_cleanup

BLOCK_DIMENSIONS = 8

# Scores and their bounds are exact integers in the first dtype whose limit exceeds every squared norm.
_EXACT_DTYPES = ((2**22, np.float32), (2**51, np.float64), (2**61, np.int64))

# Number of queries and candidates scored per batch.
_QUERY_BATCH_SIZE = 128
_MAX_CANDIDATE_BATCH_SIZE = 2048

# A dense matrix product is cheaper than gathering the unpruned pairs until at most this fraction of pairs remains.
_COMPACTION_THRESHOLD = 1 / 32


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or too large for a long."""
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**62, F.floor(component))
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    query_block: int = 1024,
    candidate_block: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties go to the smaller id. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. A row is dropped if its
    id, its vector or any component is null, or if its squared norm is at least 2^60, where scores could overflow.
    Each task holds about ``query_block`` queries and ``candidate_block`` candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    n_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)

    def group_by_tile(
        df: DataFrame, n_blocks: int, n_other_blocks: int, tile_sql: str
    ) -> GroupedData:
        replicated = df.selectExpr(
            "*",
            f"pmod(hash(vec_id), {n_blocks}) AS own",
            f"explode(sequence(0, {n_other_blocks - 1})) AS other",
        )
        return replicated.selectExpr("vec_id", "vector", f"{tile_sql} AS tile").groupBy(
            "tile"
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(
            query_rows, candidate_rows.sort_by("vec_id"), k, skip_own_id
        )

    tile_results = (
        group_by_tile(
            queries,
            n_query_blocks,
            n_candidate_blocks,
            f"own * {n_candidate_blocks}L + other",
        )
        .cogroup(
            group_by_tile(
                candidates,
                n_candidate_blocks,
                n_query_blocks,
                f"other * {n_candidate_blocks}L + own",
            )
        )
        .applyInArrow(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("CAST(vec_id AS BIGINT)", "CAST(vector AS ARRAY<BIGINT>)")
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + 1D * x * x) < {2**60}D"
    )
    return checkpoint_and_cleanup(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query in one tile. Candidates must be sorted by id."""
    query_ids = query_rows["vec_id"].to_numpy()
    candidate_ids = candidate_rows["vec_id"].to_numpy()
    blocks, norms, sentinel_score = _build_vertical_layout(
        pa.concat_tables([query_rows, candidate_rows])["vector"]
    )
    query_blocks, blocks = np.split(blocks, [len(query_ids)], axis=2)
    query_norms, norms = np.split(norms, [len(query_ids)], axis=1)

    top_scores = np.full((len(query_ids), k), sentinel_score, blocks.dtype)
    top_indices = np.zeros((len(query_ids), k), np.intp)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_slice = slice(start, start + _QUERY_BATCH_SIZE)
        query_batch = query_blocks[..., query_slice], query_norms[:, query_slice]
        for candidate_slice in _iter_candidate_batches(len(candidate_ids), k):
            query_idx, candidate_idx, scores = _find_pairs_above_threshold(
                *query_batch,
                blocks[..., candidate_slice],
                norms[:, candidate_slice],
                top_scores[query_slice, -1],
            )
            candidate_idx += candidate_slice.start
            if skip_own_id:
                scores[
                    query_ids[query_slice][query_idx] == candidate_ids[candidate_idx]
                ] = sentinel_score
            top_scores[query_slice], top_indices[query_slice] = _merge_top_k(
                top_scores[query_slice],
                top_indices[query_slice],
                query_idx,
                scores,
                candidate_idx,
            )

    query_idx, rank = np.nonzero(top_scores > sentinel_score)
    columns = (
        query_ids[query_idx],
        candidate_ids[top_indices[query_idx, rank]],
        top_scores[query_idx, rank].astype(np.int64),
    )
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _build_vertical_layout(
    vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a (block, dimension, vector) array, remaining norms after each block (rounded up), and a score floor."""
    values, offsets = get_list_buffers(vectors)
    sizes = np.diff(offsets)
    n_blocks = max(math.ceil(sizes.max() / BLOCK_DIMENSIONS), 1)
    padded = np.zeros((len(sizes), n_blocks * BLOCK_DIMENSIONS), np.int64)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = values
    blocks = padded.T.reshape(n_blocks, BLOCK_DIMENSIONS, len(sizes))

    cumulative_squares = np.cumsum(np.einsum("bdv,bdv->bv", blocks, blocks), axis=0)
    remaining_squares = cumulative_squares[-1] - cumulative_squares
    norms = np.sqrt(remaining_squares).astype(np.int64)
    norms += norms**2 < remaining_squares
    limit, dtype = next(
        entry for entry in _EXACT_DTYPES if cumulative_squares[-1].max() < entry[0]
    )
    return np.ascontiguousarray(blocks, dtype), norms.astype(dtype), -limit


def _iter_candidate_batches(n_candidates: int, k: int) -> Iterator[slice]:
    """Yield slices that start small and double, so thresholds are already high when most candidates are scored."""
    start = 0
    while start < n_candidates:
        stop = start + min(start + k + 1, _MAX_CANDIDATE_BATCH_SIZE)
        yield slice(start, stop)
        start = stop


def _find_pairs_above_threshold(
    query_blocks: np.ndarray,
    query_norms: np.ndarray,
    blocks: np.ndarray,
    norms: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of each pair that scores above its query's threshold.

    The comparison is strict because earlier candidates have smaller ids and so win ties.
    """
    block_indices = iter(range(len(blocks)))
    margins = np.repeat(-thresholds[:, None], blocks.shape[2], axis=1)
    for block_idx in block_indices:
        margins += query_blocks[block_idx].T @ blocks[block_idx]
        is_active = margins > np.outer(-query_norms[block_idx], norms[block_idx])
        if np.count_nonzero(is_active) <= _COMPACTION_THRESHOLD * is_active.size:
            break

    query_idx, candidate_idx = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    margins = margins[query_idx, candidate_idx]
    for block_idx in block_indices:
        margins += np.einsum(
            "dp,dp->p",
            query_blocks[block_idx][:, query_idx],
            blocks[block_idx][:, candidate_idx],
        )
        is_active = (
            margins
            > -query_norms[block_idx][query_idx] * norms[block_idx][candidate_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        margins = margins[is_active]
    return query_idx, candidate_idx, margins + thresholds[query_idx]


def _merge_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new pairs into each query's running top k, returning the updated scores and candidate indices."""
    n_queries, k = top_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    scores = np.concatenate([top_scores.ravel(), scores])
    candidate_idx = np.concatenate([top_indices.ravel(), candidate_idx])
    order = np.lexsort((-scores, query_idx))
    selected = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return scores[selected], candidate_idx[selected]
