"""Helpers shared by the jobs: durable intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sparkglm.sources.storage import shared_folder


def durable(df: DataFrame) -> DataFrame:
    """Compute a table once and cut its lineage, in storage that outlives any executor."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    `links` has the node columns a and b.  Returns node and component, the
    smallest node that links reach; nodes without a link are absent.

    Each step attaches the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, which shortens chains by a constant
    factor and ends when every node hangs on its component's smallest node.
    """
    edges = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Each node now has only smaller neighbours; hang them on the smallest.
        wide = wide.unionByName(centre.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        edges = durable(wide.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
