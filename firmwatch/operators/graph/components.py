"""Connected components by iterative graph contraction.

In each iteration, tasks compute local components over bounded batches of edges. A node that appears in several
batches connects their local components, and these connections form the much smaller graph of the next iteration.
Each local component's root is the node with the lowest hash. The hash is reseeded every iteration, so even a
long chain shrinks by a constant factor each time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.skew import salted_join
from firmwatch.session import checkpoint

# Number of edges that a task holds in memory at once.
EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, batch_edges: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` of the undirected string edges ``(source, target)`` with its ``component``.

    The component id is the id of an arbitrary node in that component.
    """
    label_history = []
    for seed in count():
        contracted = checkpoint(_contract_edges(edges, seed, batch_edges))
        label_history.append(contracted.select("node", "component"))
        edges = contracted.selectExpr(
            "component AS source", "explode(array_remove(roots, component)) AS target"
        )
        if edges.isEmpty():
            break

    labels = label_history.pop()
    for earlier_labels in reversed(label_history):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        joined = salted_join(
            earlier_labels, final_labels, "component", spread_by="node", how="left"
        )
        labels = checkpoint(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Return each node's local ``roots``, at most one per batch, and the ``component`` chosen among them.

    Rebalancing splits a high-degree node's edges across tasks. Sorting keeps batch boundaries deterministic on retry.
    """
    return (
        edges.hint("rebalance", "source")
        .sortWithinPartitions("source", "target")
        .selectExpr(
            "source",
            "target",
            f"xxhash64(source, {seed}) AS source_draw",
            f"xxhash64(target, {seed}) AS target_draw",
        )
        .mapInArrow(
            partial(_merge_batches, batch_edges=batch_edges), "node STRING, root STRING"
        )
        .groupBy("node")
        .agg(
            F.expr("collect_set(root) AS roots"),
            F.expr(f"min_by(root, xxhash64(root, {seed}, 0)) AS component"),
        )
    )


def _merge_batches(
    batches: Iterator[pa.RecordBatch], batch_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= batch_edges:
            yield _merge_edge_batch(buffer[:batch_edges])
            buffer = buffer[batch_edges:]
    if buffer:
        yield _merge_edge_batch(buffer)


def _merge_edge_batch(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to its root: the lowest-hash node that it is connected to within this batch."""
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate(
        [edges["source_draw"].to_numpy(), edges["target_draw"].to_numpy()]
    )
    hash_order = np.argsort(hashes, kind="stable")
    nodes = endpoints.dictionary.take(hash_order)
    left, right = np.split(np.argsort(hash_order)[codes], 2)

    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})
