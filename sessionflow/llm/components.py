"""Connected components of a table of links, by turns of large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.tables import stored


def connected(pairs: DataFrame) -> DataFrame:
    """(node, root) of every node in ``pairs`` (a, b) but the roots; a root is the smallest node of its component.

    A large star hangs the larger neighbours of each node on its smallest one, a small star the smaller ones.
    Both keep the components and end, after rounds that grow with the logarithm of the longest path, with
    every node hanging on its root.  Each round keeps its table, so that a lost executor costs one round.
    The joins are by sort and merge, as a broadcast in each round would fill the memory of Spark's driver.
    """
    edges = stored(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.where("root > node").join(lowest.hint("merge"), "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        joined = large.join(lowest.hint("merge"), "node")
        small = joined.select("node", F.col("low").alias("root")).union(joined.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
