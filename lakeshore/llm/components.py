"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.storage import stored


def _hung_on_least(links: DataFrame, nodes: DataFrame, keep: F.Column) -> DataFrame:
    """Replace each link (a, b) by one from b to the least neighbour of a, where ``keep`` holds."""
    least = nodes.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: long): node, root (its smallest node).

    Alternates two steps until nothing changes: hang the larger neighbours of each node on its
    smallest one, then the smaller ones.  The links stay about as many, and the rounds grow with
    the logarithm of a component's width.  Nodes without a link to another node don't appear.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hung_on_least(both, both, F.col("b") > F.col("a")).where("a != b").distinct()
        smaller = _hung_on_least(links, links, F.lit(True)).where("a != b")
        links = stored(smaller.unionByName(links.groupBy("a").agg(F.min("b").alias("b"))).distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
