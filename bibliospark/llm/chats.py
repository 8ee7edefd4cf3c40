"""Rendering of logged conversations, each in its longest snapshot only.

A chat service often logs a conversation again after every turn. Such a
snapshot is a prefix of a longer one; hashes that roll over the turns find it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.llm.tables import read_columns

BEGIN, END = "<|im_start|>", "<|im_end|>"


def _rolled(seed: str, place: Column) -> Column:
    """Sum over the turns so far of a hash of place, role and text."""
    turn = F.xxhash64(F.lit(seed), place, "role", F.col("text").isNull(), "text")
    so_far = Window.partitionBy("conv_id").orderBy("place")
    return F.sum(turn.cast("decimal(20,0)")).over(so_far)


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Distinct turns with their ``place`` in the conversation, the
    ``prefix`` hash of all turns up to it, and whether it is the ``last``."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = (turns.select("conv_id", "turn", "role", "text").distinct()
              .withColumn("place", F.row_number().over(in_order)))
    return (placed.withColumn("prefix", F.struct(_rolled("a", F.col("place")).alias("a"),
                                                 _rolled("b", F.col("place")).alias("b")))
            .withColumn("last", F.lead("place").over(
                Window.partitionBy("conv_id").orderBy("place")).isNull()))


def maximal(hashed: DataFrame) -> DataFrame:
    """(conv_id, n_copies) of the conversations that no longer one starts
    with; of equal conversations the smallest id."""
    whole = (hashed.where("last").groupBy("prefix")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    begun = hashed.where("not last").select("prefix").distinct()
    return whole.join(begun, "prefix", "left_anti").select("conv_id", "n_copies")


def render(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies, text): the maximal conversations of
    ``turns`` (conv_id, turn, role, text; other columns are ignored) as
    marked-up text.

    Turns are ordered by number, then role and text. A repeated row counts
    once, a null role is rendered as ``unknown`` and a null text as empty;
    all turns without a conversation id form one conversation.
    """
    hashed = with_prefix_hashes(turns)
    kept = maximal(hashed)
    line = F.concat(F.lit(BEGIN), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
                    F.coalesce("text", F.lit("")), F.lit(f"{END}\n"))
    texts = hashed.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    return (texts.join(kept, texts["conv_id"].eqNullSafe(kept["conv_id"]))
            .select(texts["conv_id"], "n_turns", "n_copies",
                    F.array_join("lines.line", "").alias("text")))


def conversation_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of all logged conversations without their snapshots."""
    return render(read_columns(spark, root, "conversations",
                               "conv_id bigint, turn bigint, role string, text string"))
