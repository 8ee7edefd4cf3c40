"""Session construction and the shared folder used for written tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "bibliospark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time zone (epoch formatting), AQE on (runtime coalescing and
    skew-join splitting), Arrow for the vectorised UDFs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and streaming checkpoints live below it so that they
    survive the loss of any executor. The setting is read from the session;
    a job never invents a machine-local folder. When no checkpoint folder is
    configured, the session's warehouse folder (the other shared location a
    cluster names) is used and ``DataFrame.checkpoint`` is pointed below it.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        value = f"{warehouse.rstrip('/')}/bibliospark-checkpoints"
        sc.setCheckpointDir(value)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def tables_dir(spark: SparkSession) -> str:
    """Root of the tables written by the jobs of this library."""
    return f"{shared_dir(spark)}/bibliospark"


def new_version_id() -> str:
    """A version name that sorts by creation time and never repeats."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the reliable checkpoint folder, with its
    lineage cut: later plans start at the checkpoint files, and a lost
    executor does not force a recomputation from the sources."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
