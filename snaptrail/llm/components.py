"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for all nodes in ``links``.

    ``links`` has two columns of node numbers. In each pass every node points at its smallest
    neighbour, then pointers are followed, until all point at the smallest node of their component.
    Both steps reduce a node's links before they are shuffled, so a node may have any number of them.
    """
    left, right = links.columns
    edges = stored(
        links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .where("a < b")
        .distinct(),
        "links",
    )
    while True:
        # Larger neighbours of a node, and the node itself, move to its smallest neighbour.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        least = least.select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        moved = (
            both.join(least, both["a"] == least["node"])
            .where("b > a")
            .select(F.col("m").alias("a"), "b")
        )
        # Smaller neighbours of a node move to the smallest of them.
        lower = moved.groupBy("b").agg(F.min("a").alias("m"))
        joined = moved.join(lower.withColumnRenamed("b", "node"), F.col("b") == F.col("node"))
        new = (
            joined.select(F.col("m").alias("a"), "b")
            .unionAll(joined.where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b")))
            .where("a < b")
            .distinct()
        )
        new = stored(new, "links")
        if _total(new) == _total(edges):
            break
        edges = new
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).unionAll(roots)


def _total(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
