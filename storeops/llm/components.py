"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from storeops.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``edges``.

    ``edges`` has the columns ``a`` and ``b``.  Large-star and small-star steps alternate
    until each node points at its root; the number of steps grows with the logarithm of
    the graph's size.  Nodes with very many edges are joined, never gathered.
    """
    now = written(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                      .where("node > root").distinct())
    state = None
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("other")).select(
            F.col("node").alias("at"), F.least("at", "other").alias("least"))
        large = both.join(least, F.col("node") == F.col("at")).where("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least")).withColumnRenamed("node", "at")
        small = large.join(least, F.col("node") == F.col("at")).where("root > least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        now = written(small.union(least.select("at", "least")).distinct())
        reached = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if reached == state:
            return now
        state = reached
