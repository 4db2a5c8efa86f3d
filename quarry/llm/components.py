"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours to the smallest of them (the node included).

    The large star moves the neighbours above the node, the small star those below it and the
    node itself.  ``edges`` holds each link once as (``u`` > ``v``).
    """
    both = edges if not large else edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    reach = both.join(lowest, "u")
    if large:
        moved = reach.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = reach.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            lowest.select("u", F.col("low").alias("v")))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every linked node; the component is its smallest node.

    ``links`` has two id columns of one type; direction, repeats and self-links do not matter,
    and rows with a null are left out.  Each step is two shuffles of the remaining links and
    ends in a written table.  Steps repeat until nothing changes, when every node points
    straight at its component.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    mark = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == mark or not row[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        mark = tuple(row)
        edges = written(_star(_star(edges, large=True), large=False), "links")
