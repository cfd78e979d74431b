"""Connected components of a graph given as edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` edges; a component is named by its smallest node.

    Alternates between linking each node's larger neighbours, and then its
    smaller ones, to the smallest neighbour, until every component is a star.
    Takes a number of rounds that grows with the logarithm of the graph's size;
    each is a few joins and aggregations, so a node may have any number of edges.
    Every shuffle costs the driver memory, so a round has no more than it needs.
    """
    link = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = now.select(F.inline(F.array(link("a", "b"), link("b", "a"))))
        # In a star, no node has two smaller neighbours, or both a smaller and a larger one.
        nodes = both.groupBy("a").agg(
            F.least(F.min("b"), F.first("a")).alias("low"), F.expr("count_if(b < a) > 1 or min(b) < first(a) and max(b) > first(a)").alias("unsettled")
        ).persist()
        if not nodes.agg(F.max("unsettled")).first()[0]:
            nodes.unpersist()
            break
        large = now.join(nodes.select(F.col("a").alias("b"), "low"), "b").select("a", F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        now = small.select(F.inline(F.array(link("a", "low"), link("b", "low")))).where("a <> b").distinct().checkpoint()
        nodes.unpersist()
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
