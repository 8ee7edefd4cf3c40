"""Shards of nearly equal bytes whose documents have similar metadata.

A k-d tree over source, language and size is cut at weighted medians along
the widest dimension until every leaf holds its share of the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.llm.tables import documents
from bibliospark.session import checkpointed

N_SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Steps of a metadata dimension, and of each digit that orders ties.
STEPS = 1_024
#: Copies of one text stay together unless they exceed this part of a shard.
HOT_SHARE = 0.02
DIMENSIONS = ("source", "lang", "size")
#: Documents that are numbered together.
SLOT_ROWS = 200_000


def _coordinates() -> dict[str, Column]:
    """Each dimension as a step from 0 to ``STEPS - 1``."""
    return {"source": F.pmod(F.xxhash64("source"), F.lit(STEPS)),
            "lang": F.pmod(F.xxhash64("lang"), F.lit(STEPS)),
            "size": F.least(F.floor(F.log2(F.col("size")) * 24), F.lit(STEPS - 1))}


def _medians(units: DataFrame, leaves: dict[int, int]) -> dict[int, tuple]:
    """For every node to split: (dimension, coordinate, tie digit, tie digit).
    Units below that position, in this order, go to the left.

    Every digit of the position comes from one byte histogram per node, so
    what is compared or collected does not grow with the documents.
    """
    part = F.create_map(*[F.lit(x) for n, k in leaves.items() for x in (n, (k // 2) / k)])
    rows = units.where(F.col("node").isin(list(leaves)))
    found = {n: () for n in leaves}
    skipped = dict.fromkeys(leaves, 0.0)
    goal: dict[int, float] = {}
    for digit in range(3):
        if digit == 0:
            cells = rows.select("node", "bytes", F.explode(F.create_map(
                *[x for d in DIMENSIONS for x in (F.lit(d), F.col(d).cast("int"))])).alias("dim", "at"))
        else:
            place = F.lit(None).cast("int")
            for n, (dim, *before) in found.items():  # nodes with units only
                here = F.col(dim) == before[0]
                if digit == 2:
                    here &= F.col("tie1") == before[1]
                place = F.when((F.col("node") == n) & here, F.col(f"tie{digit}")).otherwise(place)
            cells = rows.select("node", "bytes", F.lit("").alias("dim"), place.alias("at")) \
                .where("at is not null")
        histogram = cells.groupBy("node", "dim", "at").agg(F.sum("bytes").alias("bytes"))
        own = Window.partitionBy("node", "dim")
        histogram = histogram.select(
            "*", F.sum("bytes").over(own).alias("all"),
            (F.max("at").over(own) - F.min("at").over(own)).alias("width"),
            F.sum("bytes").over(own.orderBy("at")).alias("upto"))
        if digit == 0:
            hit = histogram.where(F.col("upto") >= F.col("all") * part[F.col("node")])
        else:
            goals = F.create_map(*[F.lit(x) for n in found for x in (n, goal[n] - skipped[n])])
            hit = histogram.where((F.col("upto") >= goals[F.col("node")]) | (F.col("upto") == F.col("all")))
        best = hit.groupBy("node", "dim", "width", "all").agg(
            F.min_by(F.struct("at", "bytes", "upto"), "at").alias("cut"))
        best = best.groupBy("node").agg(F.max(F.struct("width", "dim", "all", "cut")).alias("best"))
        for r in best.collect():
            n, cut = r["node"], r["best"]["cut"]
            if digit == 0:
                found[n] = (r["best"]["dim"],)
                goal[n] = r["best"]["all"] * (leaves[n] // 2) / leaves[n]
            before = cut["upto"] - cut["bytes"]
            # at the last digit, the units there go to the side that needs them more
            nearer = digit == 2 and 2 * (goal[n] - skipped[n]) > before + cut["upto"]
            found[n] += (cut["at"] + nearer,)
            skipped[n] += before
        found = {n: f for n, f in found.items() if f}
        if not found:
            break
    return found


def grow_tree(units: DataFrame, n_shards: int) -> DataFrame:
    """``units`` (source, lang, size as steps, tie1, tie2, bytes) with their
    ``shard``. All nodes of a level are split together."""
    units = checkpointed(units.withColumn("node", F.lit(0)))
    leaves = {0: n_shards}  # node -> shards below it; a node is named by its first shard
    while splits := {n: k for n, k in leaves.items() if k > 1}:
        node = moved = F.col("node")
        for n, (dim, *cut) in _medians(units, splits).items():
            order = F.struct(F.col(dim).cast("int"), F.col("tie1"), F.col("tie2"))
            left = order < F.struct(*[F.lit(x).cast("int") for x in cut])
            half = splits[n] // 2
            moved = F.when((node == n) & ~left, n + half).otherwise(moved)
        for n, k in splits.items():
            leaves[n], leaves[n + k // 2] = k // 2, k - k // 2
        units = checkpointed(units.withColumn("node", moved))
    return units.withColumnRenamed("node", "shard")


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``
    (doc_id, text, source, lang; other columns are ignored).

    ``size`` is the text's UTF-8 bytes plus 16; a null text has none and
    counts as empty. Copies of a text share a shard, except where there are
    so many that shards could not be equal. Null metadata is a value of its
    own. ``slot`` counts a shard's documents from 0 without gaps, repeated
    rows included. With fewer documents than shards, some shards are empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        "source", "lang")
    rows = checkpointed(rows)
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = max(1.0, HOT_SHARE * total / n_shards)
    copies = ["text_hash", "text_crc32", "size"]
    hot = (rows.groupBy(*copies).agg(F.ceil(F.sum("size") / limit).alias("pieces"))
           .where("pieces > 1"))  # at most n_shards / HOT_SHARE texts
    rows = rows.join(F.broadcast(hot), copies, "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))).drop("pieces")
    keys = [*copies, "piece"]
    tie = F.xxhash64("text_hash", "piece")
    units = rows.groupBy(*keys).agg(
        F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang"))
    at = _coordinates()
    units = units.select(
        *[F.col(k).alias(f"key_{k}") for k in keys], "bytes", *[at[d].alias(d) for d in DIMENSIONS],
        F.pmod(tie, F.lit(STEPS)).cast("int").alias("tie1"),
        F.pmod(F.shiftright(tie, 20), F.lit(STEPS * STEPS)).cast("int").alias("tie2"))
    placed = grow_tree(units, n_shards).select(
        *[F.col(f"key_{k}").alias(k) for k in keys], "shard")
    return with_slots(rows.join(placed, keys).select("doc_id", "size", "text_crc32", "shard"),
                      rows.count(), n_shards)


def with_slots(rows: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard. A shard's
    rows are counted in groups, and each group is numbered by itself."""
    groups = 1 + n_rows // (n_shards * SLOT_ROWS)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    counts = rows.groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n"))
    before = counts.withColumn("before", F.sum("n").over(
        Window.partitionBy("shard").orderBy("group")) - F.col("n")).drop("n")
    own = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id"))
    return (rows.withColumn("own", own).join(before, ["shard", "group"])
            .withColumn("slot", F.col("before") + F.col("own") - 1).drop("group", "own", "before"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and position of every document, in 40 shards of equal bytes."""
    shards = assign_shards(documents(spark, root, "source", "lang"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
