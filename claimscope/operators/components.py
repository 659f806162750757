"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.sources.tables import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Finds each linked node's component: ``node`` and ``root``, its smallest member; roots themselves are left out.

    ``links`` has two columns of one type. Every round points each node, and the larger neighbours of each node,
    to the smallest node they know, so paths halve and rounds grow with the logarithm of the longest path.
    Rounds are written under ``folder``. A hot node appears only as a join key or in partial minima.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        f"{folder}/round-0")
    turn = 0
    while True:
        # Larger neighbours move to the smallest node in reach of their shared neighbour.
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("lowest"))
        outward = edges.select(F.col("root").alias("via"), F.col("node").alias("far")).join(
            lowest.withColumnRenamed("node", "via"), "via").select(F.col("far").alias("node"), F.col("lowest").alias("root"))
        # Then smaller neighbours, and the node, move to the smallest of them.
        least = outward.groupBy("node").agg(F.min("root").alias("lowest"))
        inward = outward.join(least, "node").where("root != lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        turn += 1
        following = materialize(least.select("node", F.col("lowest").alias("root")).union(inward).distinct(), f"{folder}/round-{turn}")
        if same_links(edges, following):
            return following
        edges = following


def same_links(one: DataFrame, other: DataFrame) -> bool:
    """Whether two sets of links are equal, by their size and a sum of hashes."""
    summary = (F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")))
    return one.agg(*summary).first() == other.agg(*summary).first()
