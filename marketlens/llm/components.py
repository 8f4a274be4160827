"""Connected components of a graph given as links.

Large-star and small-star steps alternate until nothing changes: each node
hands its larger neighbours, then its smaller ones, to the smallest node it
knows.  What is left is one star per component around its smallest node.
Only links travel; none reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root


def _attach(links: DataFrame, near: DataFrame) -> DataFrame:
    """Pairs (node, neighbour) joined to the smallest node around ``node``."""
    smallest = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(smallest, "a")


def _round(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (_attach(both, both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
             .where("a > b").distinct())
    small = _attach(large, large)
    return (small.select("a", F.col("low").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a > b").distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node of its component, for
    every linked node but the roots themselves.  Links are undirected; loops
    and links with a null end are ignored."""
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"),
                          (F.col(left) != F.col(right)).alias("apart"))
             .where("apart").select("a", "b").distinct())
    print_of = None
    while True:
        links = links.checkpoint(eager=True)
        seen = tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if seen == print_of:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        print_of = seen
        links = _round(links)
