"""Streaming landing of citation responses into a latest-per-DOI table.

Responses land as files in a folder, in landing order and possibly days
after they were fetched. Each micro-batch keeps, per DOI, its successful
response with the latest ``fetched_at`` and upserts it into the target
table, which is partitioned into hash buckets of the DOI. Only the buckets
that the batch touches are merged and rewritten (dynamic partition
overwrite), so a batch costs the size of its buckets, not of the table.
The merge of a batch is first written to a staging folder named by the
batch id; a replayed batch (after a failure) reuses a complete staging
folder instead of merging again, so a restart never loses or duplicates a
key, and late arrivals land correctly because the merge is by
``fetched_at``, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.payloads import citation_fields, is_empty_object, is_valid_object
from bibliospark.operators.clean import pick_per_key
from bibliospark.sources import SCHEMAS

BUCKETS = 64

TARGET_COLUMNS = ["doi", "fetched_at", "total_citations"]


def parse_total(batch: DataFrame) -> DataFrame:
    """(doi, fetched_at, total_citations) of 200 responses, parsed by the
    citation-metrics rules (a malformed body keeps a null total)."""
    body = F.col("body")
    fields = citation_fields(body)
    usable = is_valid_object(body) & ~is_empty_object(body) & ~fields["_malformed"]
    return batch.where(F.col("http_status") == 200).select(
        "doi", "fetched_at", F.when(usable, fields["total_citations"]).alias("total_citations"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def doi_bucket(doi, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(doi), F.lit(buckets)).cast("int")


def upsert_latest(spark: SparkSession, batch: DataFrame, target_root: str, table: str,
                  epoch_id: int, buckets: int = BUCKETS) -> str:
    """Merge a batch into ``table`` by DOI, rewriting only touched buckets."""
    target = f"{target_root.rstrip('/')}/{table}"
    stage = f"{target_root.rstrip('/')}/{table}_staging/batch={epoch_id:012d}"
    made_stage = False
    if not _exists(spark, f"{stage}/_SUCCESS"):
        incoming = parse_total(batch).withColumn("bucket", doi_bucket(F.col("doi"), buckets))
        incoming = incoming.cache()
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            incoming.unpersist()
            return target
        merged = incoming
        if _exists(spark, target):
            current = spark.read.parquet(target).where(F.col("bucket").isin(touched))
            merged = current.select(*incoming.columns).unionByName(incoming)
        latest = pick_per_key(merged, ["doi"], [F.col("fetched_at")], largest=True)
        latest.write.mode("overwrite").partitionBy("bucket").parquet(stage)
        incoming.unpersist()
        made_stage = True
    (spark.read.parquet(stage).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target))
    if made_stage:
        _remove(spark, stage)
    return target


def land_citation_stream(spark: SparkSession, landing_dir: str, target_root: str,
                         checkpoint_dir: str, *, table: str = "citation_latest",
                         files_per_trigger: int | None = None, available_now: bool = True,
                         max_batches: int | None = None):
    """Run the landing stream over ``landing_dir``.

    With ``available_now`` the query processes everything present and
    stops; ``max_batches`` stops it early (a simulated interruption). The
    checkpoint makes a later run resume after the last committed batch.
    """
    reader = spark.readStream.schema(SCHEMAS["citation_payloads"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)
    done = {"n": 0}

    def sink(batch: DataFrame, epoch_id: int) -> None:
        if max_batches is not None and done["n"] >= max_batches:
            raise InterruptedError("stopped after the requested number of batches")
        upsert_latest(spark, batch, target_root, table, epoch_id)
        done["n"] += 1

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    try:
        query.awaitTermination()
    except Exception:
        if max_batches is None:
            raise
    return query


def read_latest(spark: SparkSession, target_root: str, table: str = "citation_latest") -> DataFrame:
    target = f"{target_root.rstrip('/')}/{table}"
    if not _exists(spark, target):
        return spark.createDataFrame([], "doi string, fetched_at timestamp_ntz, total_citations int")
    return spark.read.parquet(target).select(*TARGET_COLUMNS)
