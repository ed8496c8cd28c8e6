"""Connected components of links between rows, found by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.sources.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) that is not the smallest of its component.

    Alternates two steps until nothing changes: neighbours are linked to the smallest of
    them, first the larger neighbours of each node, then the smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Each round is written, so a lost
    executor costs one round at most.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    down = materialize(down, "links")
    state = None
    while True:
        now = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        # Larger neighbours b of a node get its smallest neighbour (or the node itself).
        up = down.join(least.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("m", "b").alias("b"))
        up = materialize(up.where("a > b").distinct(), "links")
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        small = up.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        down = materialize(small.select("e.*").where("a > b").distinct(), "links")
