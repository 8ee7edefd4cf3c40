"""Clustering features and the descriptive statistics of citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.normal import norm_pdf, norm_ppf
from bibliospark.operators.features import group_mean_sd, log1p_filled, zscore_by_group
from bibliospark.operators.joins import with_totals
from bibliospark.operators.ranking import (
    cumulative_positions, explode_positions, value_histogram, values_at_ranks,
)
from bibliospark.plans.outputs import ENRICHED_OUTPUTS_SQL, build_enriched_pipeline, enriched_table
from bibliospark.session import tables_dir
from bibliospark.sources import write_version

FEATURES = ["normalised_citations", "top_citation_percentile", "log_authors"]

# ------------------------------------------------------------- features


def _normalised_citations(enriched: DataFrame) -> DataFrame:
    x = enriched.withColumn("_x", F.log1p("total_citations"))
    return zscore_by_group(x, "_x", "year", "normalised_citations").drop("_x")


def _filled_percentile(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("top_citation_percentile", F.coalesce(
        F.col("top_citation_percentile").cast("double"), F.lit(100.0)))


def _log_authors(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("log_authors", log1p_filled("additional_authors"))


# Feature name -> transform that adds it; only requested features are built,
# so an unrequested feature adds nothing to the plan (no window, no join).
FEATURE_TRANSFORMS = {
    "normalised_citations": _normalised_citations,
    "top_citation_percentile": _filled_percentile,
    "log_authors": _log_authors,
}


def build_selected_features(enriched: DataFrame, wanted=FEATURES) -> DataFrame:
    """(output_id, ukprn, year, wanted features...) with only the wanted
    transforms applied, in the order of ``wanted``."""
    unknown = [f for f in wanted if f not in FEATURE_TRANSFORMS]
    if unknown:
        raise ValueError(f"unknown features: {unknown}")
    out = enriched
    for name in wanted:
        out = FEATURE_TRANSFORMS[name](out)
    return out.select("output_id", "ukprn", "year", *wanted)


def build_clustering_features(enriched: DataFrame) -> DataFrame:
    """normalised_citations = ln(1 + total_citations) standardised within
    the publication year; top_citation_percentile with null read as 100;
    log_authors = ln(1 + additional authors, null as 0)."""
    return build_selected_features(enriched, FEATURES)


def build_features_pipeline(spark: SparkSession, root: str) -> DataFrame:
    """Pure plan of the clustering features from the landed tables."""
    return build_clustering_features(build_enriched_pipeline(spark, root))


def features_table(spark: SparkSession, root: str, enriched: DataFrame | None = None) -> DataFrame:
    """The clustering features written as a new table version in the shared
    folder and read back: the iterative and per-fold jobs re-read them many
    times and should start from files, not from the payload parses. A job
    that already holds the enriched table passes it in."""
    feats = build_clustering_features(enriched if enriched is not None else enriched_table(spark, root))
    return spark.read.parquet(write_version(feats, tables_dir(spark), "clustering_features"))


def clustering_features(spark: SparkSession, root: str) -> DataFrame:
    return features_table(spark, root)


_ZSCORE_SQL = f"""
e AS ({ENRICHED_OUTPUTS_SQL}),
x AS (SELECT *, ln(1 + total_citations) AS x FROM e),
g AS (SELECT year AS gy, avg(x) AS m, stddev_samp(x) AS s FROM x WHERE year IS NOT NULL GROUP BY year),
z AS (
  SELECT x.*, CASE WHEN x.year IS NOT NULL AND g.s > 0 THEN (x.x - g.m) / g.s ELSE 0.0 END AS z
  FROM x LEFT JOIN g ON x.year = g.gy
)"""

CLUSTERING_FEATURES_SQL = f"""
WITH {_ZSCORE_SQL}
SELECT output_id, ukprn, year, z AS normalised_citations,
       coalesce(CAST(top_citation_percentile AS DOUBLE), 100.0) AS top_citation_percentile,
       ln(1 + coalesce(CAST(additional_authors AS DOUBLE), 0.0)) AS log_authors
FROM z
"""


def zscore_by_year(spark: SparkSession, root: str) -> DataFrame:
    x = enriched_table(spark, root).select(
        "output_id", "year", F.log1p("total_citations").alias("_x"))
    return zscore_by_group(x, "_x", "year", "z").select("output_id", "year", "z")


ZSCORE_BY_YEAR_SQL = f"WITH {_ZSCORE_SQL}\nSELECT output_id, year, z FROM z"


def year_mean_std(spark: SparkSession, root: str) -> DataFrame:
    x = enriched_table(spark, root).select(
        "year", F.log1p("total_citations").alias("_x"))
    return group_mean_sd(x, "_x", "year")


YEAR_MEAN_STD_SQL = f"""
WITH e AS ({ENRICHED_OUTPUTS_SQL})
SELECT year, count(ln(1 + total_citations)) AS n, avg(ln(1 + total_citations)) AS mean,
       stddev_samp(ln(1 + total_citations)) AS sd
FROM e WHERE year IS NOT NULL GROUP BY year
"""

# ----------------------------------------------------------- citations


def skewness_class(spark: SparkSession, root: str) -> DataFrame:
    c = enriched_table(spark, root).where(F.col("total_citations").isNotNull())
    g1 = F.col("skewness")
    label = (F.when(g1 > 1, "highly positively skewed").when(g1 < -1, "highly negatively skewed")
             .when((g1 > -0.5) & (g1 < 0.5), "approximately symmetric")
             .otherwise("moderately skewed"))
    return c.agg(F.count(F.lit(1)).alias("n"), F.skewness("total_citations").alias("skewness")) \
        .withColumn("class", label)


SKEWNESS_CLASS_SQL = f"""
WITH e AS ({ENRICHED_OUTPUTS_SQL}),
c AS (SELECT total_citations AS x FROM e WHERE total_citations IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mu FROM c),
k AS (SELECT n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3 FROM c, m GROUP BY n),
s AS (SELECT n, CASE WHEN m2 = 0 THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness FROM k)
SELECT n, skewness,
       CASE WHEN skewness > 1 THEN 'highly positively skewed'
            WHEN skewness < -1 THEN 'highly negatively skewed'
            WHEN skewness > -0.5 AND skewness < 0.5 THEN 'approximately symmetric'
            ELSE 'moderately skewed' END AS class
FROM s
"""


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins over [min, max]; bin 1 starts at min,
    the last bin is closed; every bin is returned, empty ones with n = 0."""
    v = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    rng = v.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = with_totals(v, rng).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    frame = with_totals(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    return (frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def citation_histogram_fixed(spark: SparkSession, root: str) -> DataFrame:
    return equal_width_histogram(enriched_table(spark, root), "total_citations", 300)


CITATION_HISTOGRAM_FIXED_SQL = f"""
WITH e AS ({ENRICHED_OUTPUTS_SQL}),
v AS (SELECT total_citations AS v FROM e WHERE total_citations IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 300)) AS INTEGER) + 1, 300) END AS bin
  FROM v, r
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, lo + (g.i - 1) * ((hi - lo) / 300) AS lower,
       lo + g.i * ((hi - lo) / 300) AS upper, coalesce(c.n, 0) AS n
FROM range(1, 301) g(i) CROSS JOIN r LEFT JOIN c ON c.bin = g.i
"""


def global_rank(spark: SparkSession, root: str) -> DataFrame:
    """rank = 1 + rows with a strictly smaller total (ties share the rank),
    from value positions joined back to the rows."""
    rows = enriched_table(spark, root).where(F.col("total_citations").isNotNull()) \
        .select("output_id", "total_citations")
    pos = cumulative_positions(value_histogram(rows, "total_citations"), "total_citations")
    return rows.join(pos.select("total_citations", F.col("start").alias("rank")),
                     "total_citations").select("output_id", "total_citations", "rank")


GLOBAL_RANK_SQL = f"""
WITH e AS ({ENRICHED_OUTPUTS_SQL})
SELECT output_id, total_citations, rank() OVER (ORDER BY total_citations) AS rank
FROM e WHERE total_citations IS NOT NULL
"""

# ------------------------------------------------------------ features, long


def features_long(features: DataFrame, names=FEATURES) -> DataFrame:
    """(feature, value) rows of the non-null feature values."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return features.selectExpr(f"stack({len(names)}, {pairs}) as (feature, value)") \
        .where(F.col("value").isNotNull())


def qq_series(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of normalised_citations: i, Phi^-1(i/(n+1)), the
    i-th smallest value, and mean + sd * theoretical."""
    vals = features_table(spark, root).where(
        F.col("normalised_citations").isNotNull()).select(F.col("normalised_citations").alias("v"))
    stats = vals.agg(F.count(F.lit(1)).alias("_n"), F.avg("v").alias("_m"),
                     F.stddev_samp("v").alias("_s"))
    pos = cumulative_positions(value_histogram(vals, "v"), "v")
    points = with_totals(explode_positions(pos), stats)
    theo = norm_ppf(F.col("i") / (F.col("_n") + 1))
    return points.select(F.col("i").cast("bigint").alias("i"), theo.alias("theoretical"),
                         F.col("v").alias("sample"),
                         (F.col("_m") + F.col("_s") * theo).alias("line"))


def density_histogram(long: DataFrame) -> DataFrame:
    """Per feature: bins b = max(Sturges, Freedman-Diaconis) over [min, max]
    with density y = n_bin / (n width) at the lower edge, and the normal
    density at 100 evenly spaced points. Quartiles are exact order
    statistics (linear interpolation) from value positions."""
    spark = long.sparkSession
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    pos = cumulative_positions(value_histogram(long, "value", ["feature"]), "value", ["feature"])
    # ranks around h = (n - 1) q for q = 0.25 and 0.75 (1-based positions)
    targets = stats.select("feature", "n").withColumn("q", F.explode(F.array(F.lit(0.25), F.lit(0.75))))
    targets = targets.withColumn("h", (F.col("n") - 1) * F.col("q")) \
        .withColumn("r1", F.floor("h").cast("long") + 1) \
        .withColumn("r2", F.least(F.col("r1") + 1, F.col("n")))
    low = values_at_ranks(pos, targets.select("feature", "q", "h", "r1", "r2"), "value", "r1",
                          ["feature"])
    both = values_at_ranks(pos, low, "value", "r2", ["feature"])
    quart = both.withColumn(
        "qv", F.col("value_at_r1") + (F.col("value_at_r2") - F.col("value_at_r1"))
        * (F.col("h") - F.floor("h"))).groupBy("feature").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("qv"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("qv"))).alias("q3"))
    st = stats.join(quart, "feature")
    iqr = F.col("q3") - F.col("q1")
    sturges = F.ceil(F.log2(F.col("n"))) + 1
    fd = F.when(iqr > 0, F.ceil((F.col("hi") - F.col("lo"))
                                / (2 * iqr * F.pow(F.col("n"), F.lit(-1.0 / 3)))))
    st = st.withColumn("b", F.greatest(sturges, F.coalesce(fd, sturges)).cast("int")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("b")).cache()
    keyed = long.join(F.broadcast(st.select("feature", "lo", "hi", "b", "w")), "feature")
    bin_idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1, F.col("b")))
    counts = keyed.select("feature", bin_idx.alias("idx")).groupBy("feature", "idx") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    frame = st.select("feature", "n", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("b"))).alias("idx"))
    bins = frame.join(counts, ["feature", "idx"], "left").select(
        "feature", F.lit("bin").alias("kind"), "idx",
        (F.col("lo") + (F.col("idx") - 1) * F.col("w")).alias("x"),
        F.try_divide(F.coalesce(F.col("cnt"), F.lit(0)).cast("double"),
                     F.col("n") * F.col("w")).alias("y"))
    grid = st.select("feature", "lo", "hi", "mean", "sd",
                     F.explode(F.sequence(F.lit(1), F.lit(100))).alias("idx"))
    x = F.col("lo") + (F.col("idx") - 1) * (F.col("hi") - F.col("lo")) / 99
    pdf = grid.select("feature", F.lit("pdf").alias("kind"), "idx", x.alias("x"),
                      norm_pdf(x, F.col("mean"), F.col("sd")).alias("y"))
    return bins.unionByName(pdf)


def density_histogram_auto(spark: SparkSession, root: str) -> DataFrame:
    return density_histogram(features_long(features_table(spark, root)))
