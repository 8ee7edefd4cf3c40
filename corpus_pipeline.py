"""A document corpus turned into packed training sequences, stage by stage.

Every stage reads what its predecessor kept and is written as a Parquet table
before the next one starts, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm import language, packing, repeats, similar
from bibliospark.llm.filters import split_by
from bibliospark.llm.tables import send_few_rows, stored
from bibliospark.session import new_version_id, tables_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a letter, with missing language labels filled by
    the prediction. Without any label to learn from, all are undetermined."""
    send_few_rows(spark)
    found = language.identify(docs, language.learn(docs))
    return (found.where((F.col("lang_pred") != language.UNDETERMINED) | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a hash of all
    their columns; it also settles ties. Rows that are equal in every column
    are one, and a row with an id goes before those without.
    """
    send_few_rows(spark)
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns]))
    classes = similar.similar_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = rows.groupBy("_row").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n"))
    members = stored(ids.join(classes, "_row"))
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "_row", "n")).alias("first")
    kept = stored(members.groupBy("component_id").agg(first).select("first._row", "first.n"))
    single, repeated = kept.where("n = 1").select("_row"), kept.where("n > 1").select("_row")
    # most rows stay as they are and are not moved; only those that occur more than once need to be gathered
    untouched, others = split_by(rows, "_row", members.join(single, "_row", "left_anti").select("_row"))
    return (untouched.unionByName(others.join(single, "_row", "left_semi"))
            .unionByName(others.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(*docs.columns))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; those of
    which nothing is left go. A character that a cut halves goes as well."""
    send_few_rows(spark)
    cut = repeats.remove_repeats(docs)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .where(F.trim("text") != "").select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids, in training sequences."""
    send_few_rows(spark)
    return packing.pack(docs, packing.default_ranks())


STAGES = [("language", identified), ("near_copies", without_near_copies),
          ("repeated_passages", without_repeats), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    base = f"{tables_dir(spark)}/corpus/{new_version_id()}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
