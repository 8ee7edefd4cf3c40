"""Scans of the text tables, with only the columns a job needs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from bibliospark.session import new_version_id, tables_dir


def read_columns(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """``<root>/<table>.parquet`` read with a declared DDL ``schema``, so
    that the scan is pruned to these columns whatever else the file holds."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parquet")


def documents(spark: SparkSession, root: str, *more: str) -> DataFrame:
    """(doc_id, text, *more) of the documents table; ``more`` names its
    string columns."""
    extra = "".join(f", {c} string" for c in more)
    return read_columns(spark, root, "documents", f"doc_id bigint, text string{extra}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder and read again."""
    spark = df.sparkSession
    path = f"{tables_dir(spark)}/text/{new_version_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_few_rows(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session send at most ``rows`` rows at once to Python from now on;
    a smaller setting stays. Whole texts are long: the usual 10,000 of them take
    tens of MB several times over, in the JVM outside its heap too."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000,
                  text_bytes: int = 1 << 21, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to ``rows`` rows and, where they have a column ``text``,
    to about ``text_bytes`` bytes of it, to bound what a task makes from them. A
    longer text stays whole."""
    for batch in batches:
        part = np.arange(batch.num_rows) // rows
        if text in batch.schema.names:
            sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
            part = part + np.cumsum(sizes, dtype=np.int64) // text_bytes
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def row_batches(rows: Iterable[dict], schema: pa.Schema, data: str, most: int = 1_000,
                data_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of at most ``most`` rows and about
    ``data_bytes`` bytes in their column ``data``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[data] or b"")
        if len(held) >= most or size >= data_bytes:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)
