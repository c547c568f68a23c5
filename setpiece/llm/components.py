"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setpiece.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in links (a, b); root is the least node of its component.

    Each pass moves every node to the neighbour that comes first in a random
    order and on to that one's, and the links with them. Links within one node
    vanish, and the passes end when none is left. In an order by id, a long
    chain would take as many passes as it has nodes.
    """
    rank = lambda node: F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))
    edges, moves = saved(_between(links)), []
    while not moves or not edges.isEmpty():
        first = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("b")).select(
            "a", F.least("b", rank("a"))["node"].alias("b"))
        moves.append(saved(first.toDF("node", "next").join(first.toDF("next", "root"), "next").select("node", "root")))
        edges = saved(_between(edges.join(moves[-1].toDF("a", "one"), "a").join(moves[-1].toDF("b", "two"), "b").select("one", "two")))
    ends = moves[0]
    for move in moves[1:]:
        ends = ends.join(move.toDF("root", "new"), "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    ends = saved(ends)
    least = ends.groupBy("root").agg(F.min("node").alias("least"))
    return ends.join(least, "root").select("node", F.col("least").alias("root"))


def _between(links: DataFrame) -> DataFrame:
    return links.toDF("a", "b").where("a <> b")
