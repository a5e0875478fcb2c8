"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link to another one.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014): each node hands its larger
    neighbours, then its smaller ones, to the smallest. Links become stars around each component's smallest
    node after a number of steps that grows with the logarithm of the graph's size. A node's links are
    only reduced and joined by key, never gathered.
    """
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where("high > low").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
        edges = (both.where("other > node").join(smallest, "node")
                 .select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct())
        smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
        handed = edges.join(smallest, "high").where("low > smallest").select(F.col("low").alias("high"), "smallest")
        edges = handed.union(smallest).distinct().withColumnRenamed("smallest", "low").checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
