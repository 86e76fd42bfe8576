"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import stored


def connected(edges: DataFrame) -> DataFrame:
    """Component of each node of edges (a, b): columns node and component, its smallest node.

    Each round merges every node into the neighbour that comes first in a new random order, then
    drops edges within a node. Rounds grow with the logarithm of the nodes, also on long chains.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)), F.col(c).alias("id"))
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = stored(both.groupBy("a").agg(F.min(order("b")).alias("other"))
                    .select(F.col("a").alias("old"), F.least(order("a"), F.col("other"))["id"].alias("new")))
        labels = stored(labels.join(to, F.col("label") == F.col("old"), "left")
                        .select("node", F.coalesce("new", "label").alias("label")))
        ends = to.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        edges = stored(edges.join(to, F.col("a") == F.col("old")).join(ends, "b")
                       .select(F.col("new").alias("a"), F.col("new_b").alias("b")).where("a <> b").distinct())
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
