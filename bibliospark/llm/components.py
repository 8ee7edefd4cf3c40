"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliospark.session import checkpointed


#: Links that one task can redirect; so few are not worth a shuffle.
FEW_LINKS = 500_000


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where the
    component is the smallest node that can be reached.

    Links are redirected to ever smaller neighbours, alternately from the
    larger and the smaller side, until all point at their component. No step
    gathers the neighbours of a node in one place, unless there are only a
    few links in all: these stay together, and nothing is shuffled.
    """
    edges = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    n, state = edges.count(), None
    while True:
        if n <= FEW_LINKS:
            edges = edges.coalesce(1)
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        large = checkpointed(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.inline(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))))
        edges = checkpointed(small.where("u <> v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        n, state = now[0], now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
