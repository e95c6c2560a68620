"""Iterative message passing over the officer-company graph without reshuffling the edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.operators.network import IS_LINK_INSOLVENT
from firmwatch.operators.skew import explode_salts_expr, find_hot_keys, salt_expr
from firmwatch.session import checkpoint, run_concurrently

OFFICER, COMPANY = "officer", "company"


class LinkGraph:
    """Bipartite graph of the distinct links, cached once per direction, partitioned and sorted by sender.

    The cache is backed by a checkpoint, from which a lost executor's partitions are rebuilt; use the graph as a
    context manager to unpersist it. If there are hot keys, their edges are salted across many tasks and incoming
    messages are pre-aggregated. Otherwise, each step takes a single shuffle.
    """

    def __init__(self, links: DataFrame):
        edges = checkpoint(
            links.filter("linked_company_number IS NOT NULL")
            .groupBy(
                F.expr(f"officer_id AS {OFFICER}"),
                F.expr(f"linked_company_number AS {COMPANY}"),
            )
            .agg(F.expr(f"count_if({IS_LINK_INSOLVENT}) > 0 AS insolvent"))
        )
        hot_keys = {side: find_hot_keys(edges, side) for side in (OFFICER, COMPANY)}
        self._salted = any(side_keys is not None for side_keys in hot_keys.values())
        for side, side_keys in hot_keys.items():
            hot_keys[side] = (
                edges.selectExpr(side, "1 AS slices").limit(0)
                if side_keys is None
                else side_keys
            )
        self._key = ["node", "salt"] if self._salted else ["node"]
        # Adaptive query execution has already sized the checkpoint's partition count to the data.
        self._partitions = max(edges.rdd.getNumPartitions(), 2)
        self._arcs = {
            receiver: self._lay_out(edges, sender, receiver, hot_keys).persist()
            for sender, receiver in ((COMPANY, OFFICER), (OFFICER, COMPANY))
        }
        run_concurrently(
            links.sparkSession,
            [directed_edges.count for directed_edges in self._arcs.values()],
        )

    def __enter__(self) -> "LinkGraph":
        return self

    def __exit__(self, *_: object) -> None:
        for directed_edges in self._arcs.values():
            directed_edges.unpersist()

    def nodes(self, side: str, *aggregates: str) -> DataFrame:
        """Return one row per ``node`` of a side, with ``aggregates`` over its edges (which expose ``insolvent``)."""
        return self._gather(self._arcs[side], aggregates)

    def send(
        self, messages: DataFrame, receiver_side: str, *aggregates: str
    ) -> DataFrame:
        """Send each row to its node's neighbours and aggregate per receiver. The rows must come from this graph."""
        if self._salted:
            messages = messages.withColumn("salt", F.expr(explode_salts_expr()))
        return self._gather(
            messages.hint("merge").join(self._arcs[receiver_side], self._key),
            aggregates,
        )

    def _lay_out(
        self,
        edges: DataFrame,
        sender: str,
        receiver: str,
        hot_keys: dict[str, DataFrame],
    ) -> DataFrame:
        if self._salted:
            edges = (
                edges.join(hot_keys[sender], sender, "left")
                .selectExpr(*edges.columns, f"{salt_expr(receiver)} AS salt")
                .join(
                    hot_keys[receiver].toDF(receiver, "receiver_slices"),
                    receiver,
                    "left",
                )
            )
        directed_edges = edges.withColumnsRenamed(
            {sender: "node", receiver: "receiver"}
        )
        return directed_edges.repartition(
            self._partitions, *self._key
        ).sortWithinPartitions(self._key)

    def _gather(self, messages: DataFrame, aggregates: tuple[str, ...]) -> DataFrame:
        if self._salted:
            by_receiver = messages.groupBy("receiver", "receiver_slices")
        else:
            by_receiver = messages.repartition(self._partitions, "receiver").groupBy(
                "receiver"
            )
        aggregated = by_receiver.agg(*map(F.expr, aggregates))
        return aggregated.withColumnsRenamed(
            {"receiver": "node", "receiver_slices": "slices"}
        )
