"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outpost.session import reliable_checkpoint


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (columns a, b) that isn't the smallest of its component.

    Alternates between hanging a node's larger neighbours and its smaller ones onto the smallest of them
    until every component is a star. A round is two minima by node, combined before they are shuffled, and
    joins on the node, so a node with very many links is spread out. Each round is stored.
    """
    def hung(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        moved = pairs.join(least, "u")
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) if larger_only else \
            moved.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        return moved.where("u <> v").distinct()

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = reliable_checkpoint(hung(hung(both, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
