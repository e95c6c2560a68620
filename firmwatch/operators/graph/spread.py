"""Insolvency distance and exposure, computed by message passing between companies and officers."""

from itertools import count

from pyspark.sql import DataFrame

from firmwatch.functions.sql import sql_literal
from firmwatch.operators.graph.messages import COMPANY, OFFICER, LinkGraph
from firmwatch.operators.merge import union_all
from firmwatch.session import checkpoint

# PageRank damping factor: the weight of the exposure that a node receives from its neighbours in each iteration.
DAMPING = 0.85
ITERATIONS = 20

_CHECKPOINT_INTERVAL = 5


def compute_insolvency_distance(links: DataFrame) -> DataFrame:
    """Return each linked company's nearest insolvent company and its distance in shared-officer ``hops``.

    Runs a multi-source breadth-first search from all insolvent companies until the frontier is empty. Ties go to
    the lowest company number. The search traverses officer nodes, so it never generates company pairs.
    """
    with LinkGraph(links) as graph:
        companies = checkpoint(graph.nodes(COMPANY, "bool_or(insolvent) AS insolvent"))
        frontiers = [
            companies.filter("insolvent")
            .drop("insolvent")
            .selectExpr("*", "node AS nearest", "0 AS hops")
        ]
        for hops in count(1):
            officers = graph.send(frontiers[-1], OFFICER, "min(nearest) AS nearest")
            reached = graph.send(
                officers, COMPANY, "min(nearest) AS nearest", f"{hops} AS hops"
            )
            # The graph is undirected, so a revisited company must be in one of the last two frontiers.
            frontier = checkpoint(
                reached.join(
                    union_all(frontiers[-2:]).hint("merge"), "node", "left_anti"
                )
            )
            if frontier.isEmpty():
                break
            frontiers.append(frontier)
    return companies.join(union_all(frontiers), "node", "left").selectExpr(
        "node AS company_number", "hops", "nearest AS nearest_insolvent"
    )


def propagate_insolvency_exposure(
    links: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each officer's and company's ``exposure``: personalised PageRank seeded at the insolvent companies.

    A node divides its exposure among its neighbours, so a link through a high-degree officer has little weight.
    The graph is bipartite, so each pass sends messages in one direction only and carries the values
    of two consecutive iterations, which halves the work.
    """
    restart_sql = sql_literal(1 - damping)
    damping_sql = sql_literal(damping)
    seed_score = {COMPANY: "max(double(insolvent))", OFFICER: "0D"}
    side, other_side = COMPANY, OFFICER
    with LinkGraph(links) as graph:
        current = graph.nodes(
            side,
            "count(*) AS degree",
            f"{seed_score[side]} AS now",
            f"{restart_sql} * {seed_score[side]} AS next",
        )
        previous = graph.nodes(other_side, "count(*) AS degree", "0D AS next")
        for remaining in reversed(range(iterations)):
            side, other_side = other_side, side
            updates = (
                f"{restart_sql} * {seed_score[side]} + {damping_sql} * sum({column} / degree) AS {column}"
                for column in ("now", "next")
            )
            previous, current = current, graph.send(
                current, side, "count(*) AS degree", *updates
            )
            if remaining == 0 or remaining % _CHECKPOINT_INTERVAL == 1:
                current = checkpoint(current)
    return union_all(
        nodes.selectExpr(
            f"'{node_type}' AS node_type",
            "node AS node_id",
            "degree",
            f"{score_column} AS exposure",
        )
        for nodes, node_type, score_column in (
            (current, side, "now"),
            (previous, other_side, "next"),
        )
    )
