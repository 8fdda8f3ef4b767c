"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalam.llm.tables import saved


def only_stars(links: DataFrame) -> bool:
    """Whether every node is either the centre of a star or hangs on one centre alone."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up > 1 or up > 0 and down > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for all nodes of ``links`` (``a``, ``b``); the component is its smallest node.

    Every node's neighbours are hung onto the smallest of them, first the larger
    neighbours and then the smaller ones, until each component is a star. A
    round only groups and joins links, so a node may have any number of them.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = saved(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        smaller = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
        least = smaller.groupBy("a").agg(F.min("b").alias("least"))
        hung = smaller.join(least, "a")
        links = saved(hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .unionByName(hung.select("a", F.col("least").alias("b"))).filter("a <> b").distinct(), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
