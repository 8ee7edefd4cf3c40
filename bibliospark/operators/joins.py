"""Enrichment joins: fill-only-where-null lookups, left joins, join audits.

Join strategy is left to Spark: lookup sides are projected to their key and
value first, so the size estimate the planner checks against
``spark.sql.autoBroadcastJoinThreshold`` is small and AQE turns the join into
a broadcast hash join at run time when the measured side fits; larger
lookups fall back to a sort-merge join, where AQE splits skewed fact keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_lookup(df: DataFrame, lookup: DataFrame, key: str, value: str, *,
                     lookup_key: str | None = None, lookup_value: str | None = None,
                     null_safe: bool = False) -> DataFrame:
    """Fill null ``value`` of ``df`` from ``lookup`` matched on the key.

    Only rows whose value is null take part in the match (the null test is
    part of the join condition), so rows that already carry a value never fan
    out; a null row matching n lookup rows becomes n rows, unmatched rows
    keep null. Null keys never match unless ``null_safe``. Looked-up values
    take the column's own type, so text that is no number stays as it is.
    """
    lk = lookup_key or key
    lv = lookup_value or value
    right = (lookup.where(F.col(lk).isNotNull()) if not null_safe else lookup) \
        .select(F.col(lk).alias("_lk"), F.col(lv).cast(df.schema[value].dataType).alias("_lv"))
    left_key = F.col(key)
    match = left_key.eqNullSafe(F.col("_lk")) if null_safe else (left_key == F.col("_lk"))
    joined = df.join(right, match & F.col(value).isNull(), "left")
    return (joined.withColumn(value, F.coalesce(F.col(value), F.col("_lv")))
            .drop("_lk", "_lv"))


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left equi join on differently named keys; the right key is dropped."""
    r = right.withColumnRenamed(right_key, "_rk")
    return left.join(r, left[left_key] == r["_rk"], "left").drop("_rk")


def join_audit(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               metric: str, *, matched_null_name: str = "matched_without_value") -> DataFrame:
    """One row: joined rows (fan-out counted), rows without a match, and
    matched rows whose ``metric`` is null -- one aggregate over the join."""
    r = right.select(F.col(right_key).alias("_rk"), F.col(metric).alias("_metric"),
                     F.lit(True).alias("_hit"))
    joined = left.select(left_key).join(r, F.col(left_key) == F.col("_rk"), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("_hit").isNull()).alias("unmatched"),
        F.count_if(F.col("_hit") & F.col("_metric").isNull()).alias(matched_null_name),
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` is a global aggregate (exactly one row, so its size is
    proven), joined on a constant key as a broadcast hash join: no
    unpartitioned window and no pairing of data rows.
    """
    one = F.lit(1)
    return df.withColumn("_one", one).join(
        F.broadcast(totals.withColumn("_one", one)), "_one").drop("_one")
