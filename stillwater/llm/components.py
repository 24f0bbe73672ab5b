"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.session import cut


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that occurs in ``links`` (a, b: both bigint).

    Nodes of one component get the same root, which is one of the nodes.  Each
    step sends every node to the smallest number in its neighbourhood and
    contracts the graph accordingly, so that a constant share of the nodes
    goes away and long chains take a logarithmic number of steps.  The numbers
    are hashed first (a one-to-one hash), since the share holds for numbers in
    random order.  Links may repeat, point either way or join a node to itself.
    """
    links = cut(links.select("a", "b"))
    edges = cut(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).distinct())
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = cut(names.select("node", F.xxhash64("node").alias("at")))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        to = cut(both.groupBy(F.col("a").alias("old")).agg(F.least(F.col("old"), F.min("b")).alias("new")))
        edges = cut(
            edges.join(to, edges.a == to.old)
            .select(F.col("new").alias("a"), "b")
            .join(to, F.col("b") == F.col("old"))
            .select("a", F.col("new").alias("b"))
            .where("a != b")
            .distinct()
        )
        labels = cut(labels.join(to, labels["at"] == to.old, "left").select("node", F.coalesce("new", "at").alias("at")))
    roots = names.select("node", F.xxhash64("node").alias("at"))
    return labels.join(roots.withColumnRenamed("node", "root"), "at").select("node", "root")
