"""Connected components of an edge table, labelled by their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the undirected ``edges`` (``a``, ``b``).

    Every round moves the larger neighbours of each node to its smallest one and
    then its smaller neighbours likewise, until all edges point to the smallest
    node of their component. Each round is a grouped minimum and a join, written
    to the shared folder, so a node with most of the edges is no burden: the
    minimum is combined before the shuffle, and the join may be split.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("u").agg(F.min("v").alias("m"))

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                   "components")
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both).withColumn("m", F.least("u", "m")), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = (large.join(smallest(large), "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct())
        moved = stored(small, "components")
        # Done when every node has one parent and no parent has a parent.
        n = moved.agg(F.count("*"), F.count_distinct("u")).first()
        if n[0] == n[1] and moved.join(moved.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            break
        links = moved
    return moved.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        moved.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
