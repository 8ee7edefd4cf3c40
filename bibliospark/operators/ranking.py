"""Order statistics without a single-partition sort.

Rows are first reduced to a value histogram (``groupBy(group, value)``,
combined map-side, so a value held by a third of all rows is one row).
Cumulative positions over the histogram are computed per range bucket:
bucket cut points come from ``percentile_approx`` over the distinct values,
each bucket is ordered in its own window partition, and bucket offsets come
from a small (groups x buckets) table. Every distinct value ``v`` then owns
the 1-based position range ``[start, end]`` of the sorted rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 500_000


def value_histogram(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """(groups..., value, n) over the non-null values."""
    return (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
            .agg(F.count(F.lit(1)).alias("n")))


def cumulative_positions(hist: DataFrame, value: str, groups: Sequence[str] = (),
                         buckets: int | None = None) -> DataFrame:
    """Add ``start`` and ``end`` (1-based positions in sorted order) and
    ``total`` (rows of the group) to a value histogram."""
    groups = list(groups)
    if buckets is None:
        distinct = hist.count()
        buckets = max(1, min(4096, math.ceil(distinct / ROWS_PER_BUCKET)))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = hist.groupBy(*groups).agg(
            F.percentile_approx(value, probs, 10000).alias("_cuts"))
        keyed = hist.join(F.broadcast(cuts), groups) if groups else _attach(hist, cuts)
        keyed = keyed.withColumn(
            "_b", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    else:
        keyed = hist.withColumn("_b", F.lit(0))
    sums = keyed.groupBy(*groups, "_b").agg(F.sum("n").alias("_bn"))
    sums = sums.withColumn(
        "_off", F.sum("_bn").over(Window.partitionBy(*groups).orderBy("_b")) - F.col("_bn")) \
        .withColumn("total", F.sum("_bn").over(Window.partitionBy(*groups)))
    run = F.sum("n").over(Window.partitionBy(*groups, "_b").orderBy(value)
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = keyed.withColumn("_run", run)
    out = ranked.join(sums.select(*groups, "_b", "_off", "total"), [*groups, "_b"])
    return (out.withColumn("end", F.col("_off") + F.col("_run"))
            .withColumn("start", F.col("end") - F.col("n") + 1)
            .drop("_b", "_off", "_run"))


def explode_positions(df: DataFrame, start: str = "start", end: str = "end",
                      out: str = "i", chunk: int = 65_536) -> DataFrame:
    """One row per position in ``[start, end]``.

    A long range (a frequent value) is first cut into chunks, which are
    spread over partitions before they are expanded, so no task expands a
    third of the table on its own.
    """
    chunks = df.withColumn("_c", F.explode(F.sequence(F.col(start), F.col(end), F.lit(chunk))))
    chunks = chunks.repartition(F.col("_c"))
    return (chunks.withColumn(out, F.explode(F.sequence(
        F.col("_c"), F.least(F.col("_c") + chunk - 1, F.col(end)))))
            .drop("_c"))


RANK_BUCKETS = 65_536


def rank_bucket_width(total: Column) -> Column:
    """Width (in ranks) of the rank buckets of a group of ``total`` rows:
    at most ``RANK_BUCKETS`` buckets per group."""
    return F.greatest(F.lit(1), F.ceil(total / RANK_BUCKETS)).cast("long")


def rank_bucket(rank: Column, width: Column) -> Column:
    return F.floor((rank - 1) / width).cast("long")


def with_rank_buckets(positions: DataFrame, width: Column, out: str = "_rb") -> DataFrame:
    """One row per rank bucket that a value's position range
    ``[start, end]`` touches (one for most values; a frequent value spans
    several). The rows per group are at most distinct values + buckets."""
    return positions.withColumn(out, F.explode(F.sequence(
        rank_bucket(F.col("start"), width), rank_bucket(F.col("end"), width))))


def values_at_ranks(positions: DataFrame, targets: DataFrame, value: str, rank: str,
                    groups: Sequence[str] = ()) -> DataFrame:
    """For each target row (groups..., rank), the value whose position
    range holds that rank (null when none does).

    Positions and targets meet on (groups, rank bucket), an equi-join, and
    the range test runs only inside a bucket: a target is compared with the
    few values of its own bucket, never with every value of its group.
    """
    groups = list(groups)
    widths = positions.groupBy(*groups).agg(
        rank_bucket_width(F.max("total")).alias("_bw"))
    p = positions.select(*groups, value, "start", "end")
    t = targets
    if groups:
        p = p.join(F.broadcast(widths), groups)
        t = t.join(F.broadcast(widths), groups, "left")
    else:
        p = _attach(p, widths)
        t = _attach(t, widths)
    p = with_rank_buckets(p, F.col("_bw")).drop("_bw").alias("p")
    t = t.withColumn("_rb", rank_bucket(F.col(rank), F.col("_bw"))).drop("_bw").alias("t")
    cond = (F.col("t._rb") == F.col("p._rb")) & (F.col(f"t.{rank}") >= F.col("p.start")) \
        & (F.col(f"t.{rank}") <= F.col("p.end"))
    for g in groups:
        cond = cond & (F.col(f"t.{g}") == F.col(f"p.{g}"))
    out_cols = [F.col(f"t.{c}") for c in targets.columns]
    return t.join(p, cond, "left").select(*out_cols, F.col(f"p.{value}").alias(f"{value}_at_{rank}"))


def _attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Columns of a one-row frame on every row (broadcast on a constant key)."""
    one = F.lit(1)
    return df.withColumn("_one", one).join(
        F.broadcast(one_row.withColumn("_one", one)), "_one", "left").drop("_one")


def interpolated_quantile(lower: Column, upper: Column, frac: Column) -> Column:
    """Linear interpolation between the two order statistics around h."""
    return lower + (upper - lower) * frac


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with ``_md_<col>``: the exact median of the non-null values
    of each column (mean of the two middle values for an even count).

    The values become per-column histograms and positions (above), so no
    task ever holds all values of a column; only the two middle ranks per
    column are looked up.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_r")).select("_r.feature", "_r.value")
    pos = cumulative_positions(value_histogram(long, "value", ["feature"]), "value", ["feature"])
    totals = pos.groupBy("feature").agg(F.max("total").alias("total"))
    lo = F.floor((F.col("total") + 1) / 2).cast("long")
    hi = F.floor(F.col("total") / 2).cast("long") + 1
    targets = totals.select("feature", F.explode(F.array_distinct(F.array(lo, hi))).alias("r"))
    hit = values_at_ranks(pos, targets, "value", "r", ["feature"])
    per = hit.groupBy("feature").agg(F.avg("value_at_r").alias("_md"))
    names = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(f"_md_{c}"))])
    return (per.withColumn("_name", names[F.col("feature")]).groupBy()
            .pivot("_name", [f"_md_{c}" for c in cols]).agg(F.first("_md")))
