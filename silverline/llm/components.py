"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges(a, b)`` with the smallest node that it can reach: ``node, component``.

    Nodes are longs. Every round points each node's larger neighbours, then its smaller ones, at the smallest node
    next to it, until every component is a star around its smallest node; that takes about log(nodes) rounds. The
    edges are written to shared storage after each round, so nothing is held by the driver or lost with an executor.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "component-edges")
    before = None
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(nearest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(nearest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                   .where("a <> b").distinct())
        edges = saved(smaller, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
