"""Connected components by alternating large-star and small-star steps.

The large-star step links a node's larger neighbours to the least node around it,
the small-star step links its smaller ones. Alternating them turns every component
into a star around its least node in a number of rounds that grows with the
logarithm of the graph. Every step is an aggregation and a join over the links, so
no component is gathered in one place, and each round's links are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller ``b``."""
    links = links.where(F.col("a") != F.col("b"))
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for all nodes of ``links`` that aren't the least themselves."""
    links = downward(links).checkpoint()
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = downward(
            around.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = downward(small.unionByName(below.select("a", F.col("least").alias("b")))).checkpoint()
        # Done when all links are stars: no centre hangs on another node.
        if links.select(F.col("b").alias("a")).join(links.select("a"), "a", "left_semi").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
