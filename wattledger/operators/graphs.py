"""Join-based graph algorithms that traverse paths in a logarithmic number of passes.

Each pass is staged to shared storage, which truncates lineage and limits recomputation after an
executor loss to one pass. Both sides of each join are read directly from files, which lets
adaptive execution split the skewed partition of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from wattledger.session import stage

# Parent pointers followed per pass. More steps mean fewer passes with more joins each.
_STEPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``edges`` has the columns ``node`` and ``other``, with ``other < node``. In each pass, a node
    keeps only the edge to its smallest neighbour (its parent) and reassigns its other edges to
    that parent. Each edge's lower endpoint then follows several parent pointers. Both steps
    preserve the components, and they converge once every node points directly to its root.
    """
    edges = stage(edges.select("node", "other").distinct())
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("other").alias("parent")))
        rewired_edges = edges.join(parents, "node").selectExpr(
            "IF(other = parent, node, other) AS node",
            "parent AS other",
            "other > parent AS moved",
        )
        parent_lookup = parents.withColumnRenamed("node", "other")
        for _ in range(_STEPS_PER_PASS):
            rewired_edges = rewired_edges.join(
                parent_lookup, "other", "left"
            ).selectExpr(
                "node",
                "coalesce(parent, other) AS other",
                "moved",
                "parent IS NULL AS at_root",
            )
        not_converged = expr("bool_or(moved OR NOT at_root) AS unsettled")
        edges = stage(rewired_edges.groupBy("node", "other").agg(not_converged))
        if edges.filter("unsettled").isEmpty():
            return edges.selectExpr("node", "other AS root")


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a start node in one or more hops.

    ``edges`` must be acyclic, with the columns ``node``, ``successor`` and ``is_start`` and one
    row per node that has a successor. Each pass doubles the hop distance (pointer jumping) and
    prunes nodes that are no longer reachable from a start node.
    """
    jumps = edges.selectExpr("node", "successor", "is_start AS reached")
    reachable = frontier = jumps.filter("reached")
    while not frontier.isEmpty():
        incoming = jumps.groupBy(col("successor").alias("node")).agg(
            bool_or("reached").alias("arrived")
        )
        next_jumps = jumps.selectExpr("node AS successor", "successor AS further")
        jumps = stage(
            jumps.join(next_jumps, "successor")
            .join(incoming, "node", "left")
            .filter("reached OR arrived IS NOT NULL")
            .selectExpr("node", "further AS successor", "reached OR arrived AS reached")
        )
        frontier = jumps.filter("reached")
        reachable = reachable.unionByName(frontier)
    return reachable.selectExpr("successor AS node").distinct()
