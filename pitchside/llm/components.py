"""Connected components of a graph whose links no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.session import free_shuffles


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest one among them and it.

    links holds (u, v) with u > v. The large step moves the neighbours above a
    node, the small step those below it.
    """
    near = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if large else links
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = near.join(least, "u")
    if large:
        return moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return (moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(least.select("u", F.col("m").alias("v"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every node that has a link; component is its smallest id.

    links has two columns of ids. Each pass is a pair of joins, and the number
    of passes grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(
                links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = now
        links = _stars(_stars(links, large=True), large=False).checkpoint()
        free_shuffles(links.sparkSession)
