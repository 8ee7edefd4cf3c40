"""Leave-one-institution-out cross-validation of the two-cluster annealing
model: each institution's outputs are judged by a model that never saw them.

All models share one table of raw points, the distinct feature vectors of every
institution with their numbers of outputs. A model is a few parameters: how it
fills and scales the points, its target shares, and which institution it
leaves out. Everything said about a model comes from sums over the points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.operators import annealing as da
from bibliospark.operators.evaluate import divergences as divergences_op
from bibliospark.operators.evaluate import regression_errors as regression_op
from bibliospark.operators.silhouette import CELLS, silhouettes
from bibliospark.plans.clustering import CV_FEATURES, cv_config
from bibliospark.plans.features import features_table
from bibliospark.plans.folds import features_by_group, fold_statistics
from bibliospark.plans.results import (
    build_all_high_institutions, build_enhanced_pipeline, build_fold_targets,
)
from bibliospark.session import checkpointed

FILLS = ("mean", "median", "mode")
SCALINGS = ("minmax", "standard")
USUAL = ("median", "standard")


def scaling_parameters(stats: pd.DataFrame, fill: str, scaling: str) -> pd.DataFrame:
    """fill, shift and scale per row of ``stats`` (n, nulls, s1, s2, min, max
    and the fills): the training values of a fold and feature. A feature
    without values is 0, one without spread keeps scale 1."""
    filled = stats[fill].fillna(0.0)
    rows = stats["n"] + stats["nulls"]
    mean = (stats["s1"] + stats["nulls"] * filled) / rows
    variance = (stats["s2"] + stats["nulls"] * filled * filled) / rows - mean * mean
    low, high = stats["min"].fillna(0.0), stats["max"].fillna(0.0)
    shift, scale = (low, high - low) if scaling == "minmax" else (mean, np.sqrt(variance.clip(lower=0)))
    constant = (low == high) | (scale == 0)
    return pd.DataFrame({"fill": filled, "shift": np.where(stats["n"] == 0, 0.0, shift),
                         "scale": np.where(constant, 1.0, scale), "low": low, "high": high})


@dataclass
class CrossValidation:
    """Fitted models and what the points say about them; arrays have one row
    per model."""

    outputs: DataFrame  # output_id, ukprn and features
    models: da.Models
    centres: np.ndarray
    eta: np.ndarray
    own_eta: np.ndarray  # weights for the outputs of the institution left out
    high: np.ndarray  # the cluster that counts as high
    sizes: np.ndarray  # training outputs per cluster
    own_sizes: np.ndarray  # left-out outputs per cluster
    quality: pd.DataFrame
    low_ends: np.ndarray  # scaled range of the training points
    high_ends: np.ndarray
    points: DataFrame


def cross_validate(spark: SparkSession, root: str, preparations=(USUAL,)) -> tuple[CrossValidation, pd.DataFrame]:
    """One model for every preparation and institution with a target share,
    in this order, and the target rows of these institutions."""
    cols, config = CV_FEATURES, cv_config()
    outputs = features_table(spark, root).select("output_id", "ukprn", *cols).dropDuplicates(["output_id"])
    enhanced = checkpointed(build_enhanced_pipeline(spark, root))
    known = build_all_high_institutions(enhanced).where("kind = 'all_high'").select(
        F.col("ukprn").alias("group"), F.lit(True).alias("all_high"))
    points = outputs.groupBy(F.col("ukprn").alias("group"), *cols).agg(F.count(F.lit(1)).cast("double").alias("w"))
    stats = fold_statistics(features_by_group(outputs, names=cols)).toPandas()
    targets = build_fold_targets(enhanced).where("high_share is not null").toPandas()
    targets = targets[targets["fold"].isin(stats["fold"])].sort_values("fold", ignore_index=True)
    if targets.empty:
        raise ValueError("no institution has both outputs and results of others")
    points = da.shared_points(points.join(known, "group", "left").fillna(False, ["all_high"]),
                              len(targets) * len(preparations))

    def per_model(column: str) -> np.ndarray:
        return np.concatenate([np.stack([scaling_parameters(
            stats[stats["feature"] == c].set_index("fold").loc[targets["fold"]], *p)[column] for c in cols], 1)
            for p in preparations]).astype(float)

    share = np.tile(targets["high_share"].to_numpy(float), len(preparations))
    models = da.Models(np.tile(targets["fold"].to_numpy(), len(preparations)), np.stack([share, 1 - share], 1),
                       per_model("fill"), per_model("shift"), per_model("scale"), leave_out=True)
    centres, eta, _, _ = da.fit_models(points, cols, models, config)
    beta, metric = 1 / config.temperatures[-1], config.metric
    k, d = centres.shape[1:]

    def labels(m: int, x: np.ndarray, weights: np.ndarray, w: np.ndarray) -> np.ndarray:
        """The weights ``w`` of points in the column of their cluster."""
        return np.eye(k)[(weights * da.attraction(x, centres[m], beta, metric)).argmax(1)] * w[:, None]

    def first(m: int, x: np.ndarray, rows: pd.DataFrame, fitted: np.ndarray, left: np.ndarray) -> np.ndarray:
        one = labels(m, x, eta[m], fitted)
        square = da.distance_sums(x, centres[m])
        e = da.attraction(x, centres[m], beta, metric)
        return np.concatenate([one.sum(0), (one.T @ x).ravel(), (one * square).sum(0),
                               one[rows["all_high"].to_numpy(bool)].sum(0),
                               (left[:, None] * e / (e * eta[m]).sum(1, keepdims=True)).sum(0), [left.sum()]])

    sums = da.model_sums(points, cols, models, k * (4 + d) + 1, first)
    sizes, sums = sums[:, :k], sums[:, k:]
    means, sums = sums[:, :k * d].reshape(-1, k, d) / np.maximum(sizes, 1)[..., None], sums[:, k * d:]
    inertia, known_high, pull, n_own = sums[:, :k].sum(1), sums[:, k:2 * k], sums[:, 2 * k:3 * k], sums[:, -1]
    own_eta = models.shares / np.maximum(pull / np.maximum(n_own, 1)[:, None], da.EPS)

    def second(m: int, x: np.ndarray, rows: pd.DataFrame, fitted: np.ndarray, left: np.ndarray) -> np.ndarray:
        one = labels(m, x, eta[m], fitted)
        square = da.distance_sums(x, means[m])
        return np.concatenate([(one * np.sqrt(square)).sum(0), (one * square).sum(0),
                               labels(m, x, own_eta[m], left).sum(0)])

    sums = da.model_sums(points, cols, models, 3 * k, second)
    quality = two_cluster_indices(sizes, means, sums[:, :k], sums[:, k:2 * k])
    middle = (sizes[..., None] * means).sum(1) / sizes.sum(1)[:, None]
    quality["inertia"] = inertia
    quality["bcss"] = (sizes * ((centres - middle[:, None]) ** 2).sum(-1)).sum(1)
    done = CrossValidation(
        outputs, models, centres, eta, own_eta, np.where(known_high[:, 0] > known_high[:, 1], 0, 1), sizes,
        sums[:, 2 * k:], quality, (per_model("low") - models.shift) / models.scale,
        (per_model("high") - models.shift) / models.scale, points)
    return done, targets


def two_cluster_indices(sizes: np.ndarray, means: np.ndarray, spread: np.ndarray, within: np.ndarray) -> pd.DataFrame:
    """davies_bouldin and calinski_harabasz of every model with two clusters,
    from their sizes, means and the sums of distances and squared distances to
    them. Null with an empty cluster or where the means meet; 1 for the latter
    without any spread."""
    apart = np.sqrt(((means[:, 0] - means[:, 1]) ** 2).sum(1))
    total, both = sizes.sum(1), (sizes > 0).all(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        bouldin = (spread / sizes).sum(1) / apart
        between = sizes.prod(1) / total * apart ** 2
        harabasz = np.where(within.sum(1) == 0, 1.0, between * (total - 2) / within.sum(1))
    return pd.DataFrame({"davies_bouldin": np.where(both & (apart > 0), bouldin, np.nan),
                         "calinski_harabasz": np.where(both, harabasz, np.nan)})


def model_silhouettes(cv: CrossValidation) -> np.ndarray:
    """Silhouette of every model's training points by their cluster, from
    cells that the tasks sum up model by model."""
    models, centres, eta, config = cv.models, cv.centres, cv.eta, cv_config()
    beta, metric, cols = 1 / config.temperatures[-1], config.metric, CV_FEATURES
    low = cv.low_ends
    width = np.where(cv.high_ends > low, cv.high_ends - low, 1.0)

    def cells(parts: int, done: set[int]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for rows, about, w, _ in da.model_parts(batch, models):
                    raw = rows[cols].to_numpy(float)
                    for m in about[~np.isin(about, list(done))]:
                        x = models.points(m, raw)
                        label = (eta[m] * da.attraction(x, centres[m], beta, metric)).argmax(1)
                        # points outside the range are only in the group that is left out
                        at = np.clip((x - low[m]) / width[m] * parts, 0, parts - 1).astype(int)
                        keys, cell = np.unique(np.column_stack([label, at]), axis=0, return_inverse=True)
                        each = np.column_stack([np.ones(len(x)), x, (x * x).sum(1)]) * w[:, None]
                        sums = np.zeros((len(keys), each.shape[1]))
                        np.add.at(sums, cell.ravel(), each)
                        yield pd.DataFrame({"model": m, "label": keys[:, 0], "cell": list(keys[:, 1:]), "w": sums[:, 0],
                                            "sums": list(sums[:, 1:-1]), "square": sums[:, -1]})

        found = cv.points.mapInPandas(run, CELLS)
        return found.groupBy("model", "label", "cell").agg(
            F.sum("w").alias("w"), F.array(*[F.sum(F.col("sums")[i]) for i in range(len(cols))]).alias("sums"),
            F.sum("square").alias("square")).where("w > 0.5")  # cells of only the left-out group are empty

    found = silhouettes(cells)
    return np.array([found[m][0] for m in range(len(models))])


def fold_results(spark: SparkSession, cv: CrossValidation, targets: pd.DataFrame, first: int = 0,
                 more: pd.DataFrame | None = None) -> DataFrame:
    """Per institution the predicted and actual percentages and their
    divergences, by the models from number ``first`` on."""
    part = slice(first, first + len(targets))
    own, at = cv.own_sizes[part], np.arange(len(targets))
    high = 100 * own[at, cv.high[part]] / own.sum(1)
    out = targets[["fold", "high_share", "actual_high_pct", "actual_low_pct"]].rename(
        columns={"high_share": "target_high_share"}).assign(predicted_high_pct=high, predicted_low_pct=100 - high)
    out = pd.concat([out, *([] if more is None else [more])], axis=1).astype({"fold": "int64"})
    rows = [[None if isinstance(v, float) and np.isnan(v) else v for v in r] for r in out.astype(object).to_numpy().tolist()]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'fold' else 'double'}" for c in out.columns))
    p, a = F.col("predicted_high_pct") / 100, F.col("actual_high_pct") / 100
    frame = frame.select("*", p.alias("_p0"), (1 - p).alias("_p1"), a.alias("_a0"), (1 - a).alias("_a1"))
    return divergences_op(frame, ["_p0", "_p1"], ["_a0", "_a1"]).drop("_p0", "_p1", "_a0", "_a1")


def logo_cv_clustering(spark: SparkSession, root: str) -> DataFrame:
    """One row per left-out institution: target share, predicted and actual
    high / low percentages, their divergences, and how well the model's
    clusters separate the rows it was fitted to. A row with fold null holds
    the means."""
    cv, targets = cross_validate(spark, root)
    cv.quality["silhouette"] = model_silhouettes(cv)
    out = fold_results(spark, cv, targets, more=cv.quality).select(
        "fold", "target_high_share", "actual_high_pct", "actual_low_pct", "predicted_high_pct", "predicted_low_pct",
        "kl", "js", "tvd", "silhouette", "davies_bouldin", "calinski_harabasz", "inertia", "bcss")
    return out.unionByName(out.agg(F.lit(None).cast("bigint").alias("fold"),
                                   *[F.avg(c).alias(c) for c in out.columns[1:]]))


def _judged(results: DataFrame) -> DataFrame:
    return results.where("actual_high_pct is not null")


def _errors(results: DataFrame) -> DataFrame:
    return regression_op(_judged(results), "actual_high_pct", "predicted_high_pct", "actual_low_pct",
                         "predicted_low_pct")


def cv_regression_errors(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, MAPE and R2 of the cross-validated model's predicted
    high percentage against the actual one, over folds."""
    return _errors(fold_results(spark, *cross_validate(spark, root)))


def cv_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Per fold KL, JS and TVD between the cross-validated model's predicted
    and the actual shares, plus a row with fold null holding the means."""
    per = _judged(fold_results(spark, *cross_validate(spark, root))).select("fold", "kl", "js", "tvd")
    return per.unionByName(per.agg(F.lit(None).cast("bigint").alias("fold"), *[F.avg(c).alias(c) for c in per.columns[1:]]))


def cv_preparation_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The cross-validated model's errors under each way to fill missing
    values and to scale features, best first. All models are fitted together."""
    preparations = [(f, s) for f in FILLS for s in SCALINGS]
    cv, targets = cross_validate(spark, root, preparations)
    rows = []
    for i, (fill, scaling) in enumerate(preparations):
        results = fold_results(spark, cv, targets, i * len(targets))
        means = _judged(results).agg(F.count(F.lit(1)).alias("folds"), *[F.avg(c).alias(c) for c in ("kl", "js", "tvd")])
        rows.append({"fill": fill, "scaling": scaling, **_errors(results).first().asDict(), **means.first().asDict()})
    rows.sort(key=lambda r: (r["mae"] is None, r["mae"], r["fill"], r["scaling"]))
    columns = ("folds bigint, mae double, rmse double, mape double, r2 double, kl double, js double, tvd double")
    return spark.createDataFrame([{"position": i, **r} for i, r in enumerate(rows, 1)],
                                 f"position int, fill string, scaling string, {columns}")


def output_quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """For every output, the high or low label that the model fitted without
    its institution gives it."""
    cv, _ = cross_validate(spark, root)
    models, centres, weights, high = cv.models, cv.centres, cv.own_eta, cv.high
    beta, metric, cols = 1 / cv_config().temperatures[-1], cv_config().metric, CV_FEATURES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own = rows[rows["ukprn"].isin(models.group)]
            m = np.searchsorted(models.group, own["ukprn"])  # each row's model
            x = models.points(m, own[cols].to_numpy(float))
            cluster = (weights[m] * da.attraction(x, centres[m], beta, metric)).argmax(1)
            yield own[["output_id", "ukprn"]].astype("int64").assign(
                cluster=cluster, label=np.where(cluster == high[m], "high", "low"))

    return cv.outputs.where(F.col("ukprn").isNotNull()).mapInPandas(
        run, "output_id bigint, ukprn bigint, cluster int, label string")


def cluster_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Per left-out institution, the share of training rows (fit labels)
    and of left-out rows (batch predictions) in each cluster id, with the
    fold's name for the cluster. Shares are by cluster id, so a fold whose
    clusters come out in the other order is still reported correctly."""
    cv, targets = cross_validate(spark, root)
    rows = [(int(fold), role, j, "high" if j == cv.high[m] else "low", float(sizes[m, j] / sizes[m].sum()))
            for m, fold in enumerate(targets["fold"])
            for role, sizes in (("train", cv.sizes), ("test", cv.own_sizes)) for j in range(sizes.shape[1])]
    return spark.createDataFrame(rows, "fold bigint, role string, cluster int, label string, share double")
