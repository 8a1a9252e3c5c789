"""Connected components of a graph given as links, by randomised contraction.

In each round every node moves to the neighbour (or itself) with the smallest
salted hash, links are renamed accordingly, and links inside one node vanish.
The expected number of nodes shrinks by a constant factor per round whatever the
shape of the graph. A hub with very many links is one key of a partial
aggregation and the many-row side of a join with one row per node, which
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def _order(node: Column, salt: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(salt)).alias("h"), node.alias("node"))


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links``, whose long columns ``a`` and ``b`` hold the linked nodes.

    Nodes of one component share a root, which is one of them. Links from a node
    to itself and repeated links are allowed; links with a null end are ignored.
    No links give no rows.
    """
    links = materialize(links.select("a", "b").where("a is not null and b is not null").distinct(), "links")
    moves = None
    salt = 0
    while moves is None or not links.isEmpty():
        ends = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(F.min(_order(F.col("b"), salt)).alias("best"))
        move = materialize(
            nearest.select("node", F.least("best", _order(F.col("node"), salt))["node"].alias("root")), "moves"
        )
        renamed = (
            links.join(move.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        links = materialize(renamed, "links")
        if moves is None:
            moves = move
        else:
            later = move.select(F.col("node").alias("root"), F.col("root").alias("moved"))
            moves = moves.join(later, "root", "left").select("node", F.coalesce("moved", "root").alias("root"))
        salt += 1
    return moves
