"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``parent``. Large-star connects a node's larger neighbours to its
minimum neighbour, and small-star does the same for its smaller neighbours. Alternating them converges to one star per
component, in practice in a logarithmic number of iterations regardless of graph diameter.

Adjacency lists are never collected. The minimum neighbour is computed with partial aggregation and joined back to the
edges, so adaptive query execution can split partitions skewed by high-degree nodes. Each iteration is checkpointed,
so losing an executor costs at most one iteration.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.frames import checkpoint_and_cleanup


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edge_list`` with its component's minimum node as ``parent``.

    The minimum nodes themselves are omitted. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edge_list.toDF("one", "other").filter("one <> other")
    edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    for step in cycle((_large_star, _small_star)):
        edges = checkpoint_and_cleanup(edges.distinct())
        unsettled = checkpoint_and_cleanup(_find_unconverged_nodes(edges))
        if not unsettled.count():
            return edges
        edges = step(edges, unsettled)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the root nor a leaf of a star, with their minimum neighbour as ``least``.

    Large-star and small-star leave the edges of all other nodes unchanged.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, smaller)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.expr("min(smaller) AS least"), F.expr("count(*) AS degree")
    )
    return node_stats.filter("least IS NOT NULL AND degree > 1").select("node", "least")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    joined = edges.join(unsettled.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    joined = edges.join(unsettled, "node", "left")
    return joined.selectExpr(
        "if(least < parent, parent, node) AS node", "coalesce(least, parent) AS parent"
    )
