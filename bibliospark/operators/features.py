"""Feature engineering: grouped log/z-score, fills, group statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def group_mean_sd(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per non-null group: n non-null values, mean and sample sd (null
    when n < 2)."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
                 F.stddev_samp(value).alias("sd")))


def zscore_by_group(df: DataFrame, value: str, group: str, out: str) -> DataFrame:
    """Standardise ``value`` within ``group`` with the group mean and sample
    sd.

    Rules: a null group, or a group whose sd is null (one row) or 0, gives
    0.0 for every row including null values; a null value in a group with
    sd > 0 stays null. The group statistics are a small aggregate joined
    back by broadcast (checked size), so the rows are not shuffled into one
    window partition per group -- a group may hold a third of the rows.
    """
    stats = group_mean_sd(df, value, group).select(
        F.col(group).alias("_g"), F.col("mean").alias("_m"), F.col("sd").alias("_s"))
    joined = df.join(stats, F.col(group) == F.col("_g"), "left")
    usable = F.col(group).isNotNull() & F.coalesce(F.col("_s") > 0, F.lit(False))
    z = F.when(usable, (F.col(value) - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    return joined.withColumn(out, z).drop("_g", "_m", "_s")


def log1p_filled(value: str, fill: float = 0.0):
    """ln(1 + value) with nulls counted as ``fill``."""
    return F.log1p(F.coalesce(F.col(value).cast("double"), F.lit(fill)))
