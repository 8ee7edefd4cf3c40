"""Table sinks.

Versioned tables: a job that patches a table never overwrites the path it
reads (Spark reads lazily, so an in-place overwrite deletes its own input).
Each write goes to ``<root>/<table>/v=<version>`` and readers take the
latest complete version (one with a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bibliospark.session import new_version_id


def csv_options(sep: str = ",") -> dict[str, str]:
    """Options shared by the delimited writer and reader so that a file
    round-trips: white space kept, quotes doubled, ISO timestamps. As in any
    plain CSV file, an empty string and a null are both an empty field and
    read back as null."""
    return {
        "header": "true", "sep": sep, "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_delimited(df: DataFrame, path: str, *, sep: str = ",",
                    mode: str = "overwrite") -> str:
    """Write a delimited file with a header line and no row index column."""
    (df.write.mode(mode).options(**csv_options(sep)).csv(path))
    return path


def new_version_path(root: str, table: str) -> str:
    """A fresh, never used path for the next version of ``table``."""
    return f"{root.rstrip('/')}/{table}/v={new_version_id()}"


def write_version(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as a new parquet version of ``table``; returns its path."""
    path = new_version_path(root, table)
    df.write.mode("errorifexists").parquet(path)
    return path


def _versions(spark: SparkSession, root: str, table: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}")
    fs = base.getFileSystem(conf)
    if not fs.exists(base):
        return []
    done = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if p.getName().startswith("v=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append(p.toString())
    return sorted(done)


def latest_version(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the newest complete version of ``table``, or None."""
    versions = _versions(spark, root, table)
    return versions[-1] if versions else None


def read_latest_version(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = latest_version(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table} under {root}")
    return spark.read.parquet(path)
