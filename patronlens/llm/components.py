"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Every round contracts the graph: each node moves to that neighbour, itself
    included, whose hash is smallest. The random order shrinks chains by a
    constant factor and stars at once, so a graph takes logarithmically many
    rounds. Nodes and links stay distributed throughout.
    """
    order = lambda node: F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(order("b")).alias("lowest"))
        moves.append(stored(lowest.select(
            F.col("a").alias("node"), F.least("lowest", order("a"))["node"].alias("root")), "moves"))
        to = moves[-1]
        links = stored(
            links.join(to.toDF("a", "root_a"), "a").join(to.toDF("b", "root_b"), "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for to in moves[1:]:
        found = (found.join(to.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    found = stored(found, "roots")
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")
