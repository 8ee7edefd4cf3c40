"""Delimited-text scans: header files, ';' files with decimal commas, and
files whose header follows a preamble of free text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliospark.functions.columns import decimal_comma_to_double
from bibliospark.sources.sinks import csv_options


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, *,
                   sep: str = ",", decimal_comma: tuple[str, ...] = ()) -> DataFrame:
    """Scan a delimited file with a header line and an explicit schema.

    Columns named in ``decimal_comma`` are declared as strings in ``schema``
    and converted to double with ',' read as the decimal point (the CSV
    reader has no decimal-comma option); text that is not a number is null.
    """
    df = (spark.read.schema(schema).options(**csv_options(sep))
          .option("multiLine", True).option("mode", "PERMISSIVE")
          .csv(path))
    for name in decimal_comma:
        df = df.withColumn(name, decimal_comma_to_double(F.col(name)))
    return df


def read_after_preamble(spark: SparkSession, path: str, schema: T.StructType,
                        skip_lines: int, *, sep: str = ",") -> DataFrame:
    """Scan one delimited file whose header sits after ``skip_lines`` lines.

    The CSV source has no skip-rows option. Hadoop text splits are listed in
    offset order, so ``zipWithIndex`` numbers the lines of the file in order
    across all of its splits (a distributed pass, not a single task); the
    preamble lines are dropped and the rest is parsed by the CSV reader with
    the header line that follows them.
    """
    lines = (spark.sparkContext.textFile(path).zipWithIndex()
             .filter(lambda pair: pair[1] >= skip_lines)
             .map(lambda pair: pair[0]))
    return spark.read.schema(schema).options(**csv_options(sep)).csv(lines)
