"""Size-constrained annealing on the features of all outputs: fit, batch
prediction, exact group sizes, model quality and cluster naming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.operators import annealing as da
from bibliospark.operators.balance import exact_sizes
from bibliospark.operators.evaluate import (
    calinski_harabasz, davies_bouldin, name_clusters as name_op, predicted_shares as shares_op,
    silhouette_squared,
)
from bibliospark.operators.joins import with_totals
from bibliospark.operators.ranking import column_medians
from bibliospark.operators.silhouette import silhouette
from bibliospark.plans.features import features_table
from bibliospark.functions.columns import output_type_label
from bibliospark.plans.outputs import unit_submissions
from bibliospark.session import checkpointed
from bibliospark.sources import read_table
from bibliospark.plans.results import build_all_high_institutions, build_enhanced_pipeline

CV_FEATURES = ["normalised_citations", "top_citation_percentile"]
ALL = 0  # fold id of a model fitted on every row


def cv_config() -> da.AnnealingConfig:
    """The jobs' configuration: two clusters, seed 42."""
    return da.AnnealingConfig(k=2, seed=42)


# --------------------------------------------------------- single model


def scaled_outputs(spark: SparkSession, root: str,
                   enriched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every output with its scaled features, and the distinct points of them
    with weights.

    Null features are filled with the feature median, then standard-scaled
    with the population moments of the filled column; the scalars come
    from one aggregate each and are attached as a one-row broadcast.
    """
    cols = CV_FEATURES
    feats = features_table(spark, root, enriched).select("output_id", "ukprn", *cols) \
        .dropDuplicates(["output_id"])  # several journal matches are one output
    med = column_medians(feats, cols)
    filled = with_totals(feats, med).select(
        "output_id", "ukprn", *[F.coalesce(F.col(c), F.col(f"_md_{c}")).alias(c) for c in cols])
    mom = filled.agg(*[F.avg(c).alias(f"_mu_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"_sd_{c}") for c in cols])
    scaled = with_totals(filled, mom).select(
        "output_id", "ukprn", F.lit(ALL).cast("bigint").alias("fold"),
        *[((F.col(c) - F.col(f"_mu_{c}"))
           / F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}"))).alias(c)
          for c in cols])
    scaled = checkpointed(scaled)
    return scaled, checkpointed(scaled.groupBy("fold", *cols).agg(F.count(F.lit(1)).cast("double").alias("w")))


def _all_rows_model(spark: SparkSession, root: str, config: da.AnnealingConfig,
                    enriched: DataFrame | None = None):
    """One model over every output, target shares from all institutions."""
    scaled, points = scaled_outputs(spark, root, enriched)
    totals = build_enhanced_pipeline(spark, root).agg(
        F.sum("high_scoring_outputs").alias("h"), F.sum("low_scoring_outputs").alias("l")).first()
    high = float(totals["h"]) / float(totals["h"] + totals["l"])
    shares = {ALL: [high, 1.0 - high]}
    states = da.fit(points, CV_FEATURES, shares, config)
    return scaled, points, states, shares


def annealing_fit(spark: SparkSession, root: str) -> DataFrame:
    """Centres, labelled weights and targets of the model over all outputs."""
    config = cv_config()
    _, points, states, shares = _all_rows_model(spark, root, config)
    labels = da.label_points(points, CV_FEATURES, states, config)
    counts = labels.groupBy("fold", F.col("label").alias("cluster")).agg(F.sum("w").alias("n"))
    cen = da.centres_frame(spark, states, CV_FEATURES)
    target = spark.createDataFrame([(ALL, j, float(s)) for j, s in enumerate(shares[ALL])],
                                   "fold long, cluster int, target_share double")
    return cen.join(target, ["fold", "cluster"]).join(counts, ["fold", "cluster"], "left") \
        .fillna(0.0, ["n"]).drop("fold")


def annealing_predict(spark: SparkSession, root: str) -> DataFrame:
    """Each institution's outputs as one batch assigned to the fixed centres
    of the all-outputs model."""
    config = cv_config()
    scaled, _, states, _ = _all_rows_model(spark, root, config)
    batches = scaled.where(F.col("ukprn").isNotNull()).groupBy(
        F.col("ukprn").alias("fold"), *CV_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("w"))
    model = states[ALL]
    per_batch = {int(r[0]): model for r in batches.select("fold").distinct().collect()}
    labelled = da.predict(batches, CV_FEATURES, per_batch, config)
    return scaled.where(F.col("ukprn").isNotNull()).join(
        labelled.select(F.col("fold").alias("ukprn"), *CV_FEATURES, F.col("label").alias("cluster")),
        ["ukprn", *CV_FEATURES]).select("output_id", "ukprn", "cluster")


def rebalance_two_clusters(spark: SparkSession, root: str) -> DataFrame:
    config = cv_config()
    _, points, states, shares = _all_rows_model(spark, root, config)
    labels = checkpointed(da.label_points(points, CV_FEATURES, states, config))
    moved = da.rebalance_two(labels, CV_FEATURES, states, shares)
    before = labels.groupBy(F.col("label").alias("cluster")).agg(F.sum("w").alias("n_before"))
    after = moved.groupBy(F.col("label").alias("cluster")).agg(F.sum("w").alias("n_after"))
    n = sum(r[0] for r in points.select(F.sum("w")).collect())
    target = spark.createDataFrame(
        [(j, float(s), float(round(s * n))) for j, s in enumerate(shares[ALL])],
        "cluster int, target_share double, target_n double")
    return target.join(before, "cluster", "left").join(after, "cluster", "left").fillna(0.0)


def inertia_bcss(spark: SparkSession, root: str) -> DataFrame:
    config = cv_config()
    _, points, states, _ = _all_rows_model(spark, root, config)
    labels = da.label_points(points, CV_FEATURES, states, config)
    return da.inertia_bcss(labels, CV_FEATURES, states).drop("fold")


def labelled_outputs(spark: SparkSession, root: str, enriched: DataFrame | None = None) -> DataFrame:
    """(output_id, ukprn, cluster) of the all-outputs model's fit labels."""
    config = cv_config()
    scaled, points, states, _ = _all_rows_model(spark, root, config, enriched)
    labels = da.label_points(points, CV_FEATURES, states, config)
    return scaled.join(labels.select("fold", *CV_FEATURES, F.col("label").alias("cluster")),
                       ["fold", *CV_FEATURES]).select("output_id", "ukprn", "cluster")


def annealing_labels(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every output in the all-outputs model and its Euclidean
    distance to both centres, in scaled features."""
    config = cv_config()
    scaled, _, states, _ = _all_rows_model(spark, root, config)
    labelled = da.label_points(scaled, CV_FEATURES, states, config)
    return labelled.select("output_id", F.col("label").cast("int").alias("cluster"), *[
        da.distance_columns(CV_FEATURES, [F.lit(float(v)) for v in centre], "euclidean")
        .alias(f"distance_{j}") for j, centre in enumerate(states[ALL].centers)])


def balanced_output_groups(spark: SparkSession, root: str, groups: int = 5) -> DataFrame:
    """All outputs in groups of similar outputs whose sizes differ by one at
    most: clusters of equal target shares, then made exact."""
    config = da.AnnealingConfig(k=groups, seed=42)
    scaled, points = scaled_outputs(spark, root)
    states = da.fit(points, CV_FEATURES, {ALL: [1 / groups] * groups}, config)
    distances = F.array(*[da.distance_columns(CV_FEATURES, [F.lit(float(v)) for v in centre], "euclidean")
                          for centre in states[ALL].centers])
    rows = da.label_points(scaled, CV_FEATURES, states, config).select(
        "output_id", F.col("label").cast("int").alias("model_cluster"), distances.alias("distances"))
    n = rows.count()
    targets = [n // groups + (j < n % groups) for j in range(groups)]
    return exact_sizes(rows, "output_id", "model_cluster", "distances", targets).select(
        "output_id", "model_cluster", "final_cluster", "distances")


def output_type_quality_split(spark: SparkSession, root: str) -> DataFrame:
    """Per output type, the outputs in the high and the low cluster."""
    labels = checkpointed(labelled_outputs(spark, root))
    high = build_all_high_institutions(build_enhanced_pipeline(spark, root)) \
        .where(F.col("kind") == "all_high")
    types = unit_submissions(read_table(spark, root, "submissions")).select("output_id", "output_type")
    return type_split(types.join(labels, "output_id").join(name_op(labels, high), "cluster"), "label")


def type_split(rows: DataFrame, cohort: str) -> DataFrame:
    """Counts and percentages of the high and low rows per ``output_type``."""
    n = F.count(F.lit(1))
    parts = {c: F.count_if(F.col(cohort) == c) for c in ("high", "low")}
    return rows.where(F.col("output_type").isNotNull()).groupBy("output_type").agg(
        n.alias("total"), *[x for c, v in parts.items() for x in (
            v.alias(f"{c}_outputs"), (100.0 * v / n).alias(f"{c}_pct"))]).select(
        "output_type", output_type_label(F.col("output_type")).alias("label"), "total",
        "high_outputs", "high_pct", "low_outputs", "low_pct")


def name_clusters(spark: SparkSession, root: str) -> DataFrame:
    high = build_all_high_institutions(build_enhanced_pipeline(spark, root)) \
        .where(F.col("kind") == "all_high")
    return name_op(labelled_outputs(spark, root), high)


def predicted_shares(spark: SparkSession, root: str) -> DataFrame:
    rows = checkpointed(labelled_outputs(spark, root))
    high = build_all_high_institutions(build_enhanced_pipeline(spark, root)) \
        .where(F.col("kind") == "all_high")
    return shares_op(rows, name_op(rows, high))


# ------------------------------------------------------------ indices


def labelled_feature_points(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled (normalised_citations, top_citation_percentile) with label 1
    for outputs of all-high institutions, else 0; null features dropped."""
    feats = features_table(spark, root).na.drop(subset=CV_FEATURES)
    high = build_all_high_institutions(build_enhanced_pipeline(spark, root)) \
        .where(F.col("kind") == "all_high").select("ukprn", F.lit(1).alias("_h"))
    return feats.join(F.broadcast(high), "ukprn", "left").select(
        *CV_FEATURES, F.coalesce(F.col("_h"), F.lit(0)).alias("label"))


def silhouette_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of the same points and labels, within 0.02
    at any size."""
    return silhouette(labelled_feature_points(spark, root), CV_FEATURES)


def silhouette_squared_index(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the same points and labels with squared Euclidean
    dissimilarity: exact without pairing points, at any size."""
    return silhouette_squared(labelled_feature_points(spark, root), CV_FEATURES)


def davies_bouldin_index(spark: SparkSession, root: str) -> DataFrame:
    return davies_bouldin(labelled_feature_points(spark, root), CV_FEATURES)


def calinski_harabasz_index(spark: SparkSession, root: str) -> DataFrame:
    return calinski_harabasz(labelled_feature_points(spark, root), CV_FEATURES)
