"""Cluster quality indices, cluster naming, predicted shares, regression
errors and divergences between share distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bibliospark.operators.joins import with_totals


def _sqdist(cols_a: list[Column], cols_b: list[Column]) -> Column:
    return sum(((a - b) * (a - b) for a, b in zip(cols_a, cols_b)), F.lit(0.0))


def label_centroids(points: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    return points.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                     *[F.avg(c).alias(f"_m_{c}") for c in cols])


def calinski_harabasz(points: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    """(B/(K-1)) / (W/(n-K)) with label-mean centroids; 1.0 when W = 0."""
    cent = label_centroids(points, cols, label)
    overall = points.agg(F.count(F.lit(1)).alias("_total_n"), *[F.avg(c).alias(f"_g_{c}") for c in cols])
    j = points.join(F.broadcast(cent), label)
    w = j.agg(F.sum(_sqdist([F.col(c) for c in cols], [F.col(f"_m_{c}") for c in cols])).alias("W"))
    b = with_totals(cent, overall).agg(
        F.sum(F.col("_n") * _sqdist([F.col(f"_m_{c}") for c in cols],
                                    [F.col(f"_g_{c}") for c in cols])).alias("B"),
        F.count(F.lit(1)).alias("K"), F.first("_total_n").alias("N"))
    res = with_totals(b, w)
    idx = F.when(F.col("K") < 2, F.lit(None).cast("double")).when(F.col("W") == 0, F.lit(1.0)) \
        .otherwise((F.col("B") / (F.col("K") - 1)) / (F.col("W") / (F.col("N") - F.col("K"))))
    return res.select(idx.alias("calinski_harabasz"))


def davies_bouldin(points: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    """Mean over labels of max over other labels of (s_k + s_l) / d(c_k, c_l);
    s_k = mean distance of the label's points to its centroid."""
    cent = label_centroids(points, cols, label)
    j = points.join(F.broadcast(cent), label)
    s = j.groupBy(label).agg(F.avg(F.sqrt(_sqdist([F.col(c) for c in cols],
                                                   [F.col(f"_m_{c}") for c in cols]))).alias("_s"))
    cs = cent.join(s, label)
    a = cs.select(*[F.col(c).alias(f"a_{c}") for c in cs.columns])
    b = cs.select(*[F.col(c).alias(f"b_{c}") for c in cs.columns])
    # one row per ordered pair of labels: K x K over the label table
    pairs = a.join(F.broadcast(b), F.col(f"a_{label}") != F.col(f"b_{label}"))
    d = F.sqrt(_sqdist([F.col(f"a__m_{c}") for c in cols], [F.col(f"b__m_{c}") for c in cols]))
    worst = pairs.groupBy(f"a_{label}").agg(F.max(F.try_divide(F.col("a__s") + F.col("b__s"), d)).alias("_r"))
    return worst.agg(F.avg("_r").alias("davies_bouldin"))


def silhouette_squared(points: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    """Mean silhouette with squared Euclidean dissimilarity, exact in O(n k).

    With squared distances the mean dissimilarity of a point to a label
    expands into that label's count, vector sum and sum of squared norms,
    so no pair of points is ever formed; this is Spark ML's
    ``ClusteringEvaluator`` silhouette (a singleton label scores 0). The
    scalar it returns is wrapped as a one-row frame.
    """
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    rows = points.na.drop(subset=cols).select(*cols, F.col(label).cast("double").alias("_label"))
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(rows)
    evaluator = ClusteringEvaluator(featuresCol="_features", predictionCol="_label",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    value = evaluator.evaluate(vec)
    return points.sparkSession.createDataFrame([(float(value),)], "silhouette_squared double")


def name_clusters(labelled: DataFrame, high_groups: DataFrame, group: str = "ukprn",
                  label: str = "cluster") -> DataFrame:
    """Cluster 0 means 'high' only when strictly more rows of the known
    all-high groups fall in it than in cluster 1; ties name cluster 1."""
    hits = labelled.join(high_groups.select(group).distinct(), group, "left_semi")
    c = hits.agg(F.count_if(F.col(label) == 0).alias("_c0"), F.count_if(F.col(label) == 1).alias("_c1"))
    zero_high = F.col("_c0") > F.col("_c1")
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).alias("cluster"), F.when(zero_high, "high").otherwise("low").alias("label")),
        F.struct(F.lit(1).alias("cluster"), F.when(zero_high, "low").otherwise("high").alias("label")),
    )).alias("_r")).select("_r.cluster", "_r.label")


def predicted_shares(labelled: DataFrame, naming: DataFrame, label: str = "cluster") -> DataFrame:
    """Percent of rows per named label, by cluster id; labels without rows 0."""
    named = labelled.join(F.broadcast(naming.withColumnRenamed("cluster", label)), label)
    total = labelled.agg(F.count(F.lit(1)).alias("_t"))
    counts = named.groupBy("label").agg(F.count(F.lit(1)).alias("_c"))
    frame = naming.select("label").distinct()
    return with_totals(frame.join(counts, "label", "left"), total).select(
        "label", (100.0 * F.coalesce(F.col("_c"), F.lit(0)) / F.col("_t")).alias("pct"))


def kl_bits(p: list[Column], q: list[Column]) -> Column:
    """sum p log2(p / (q + 1e-8) + 1e-8)."""
    return sum((pi * F.log2(pi / (qi + 1e-8) + 1e-8) for pi, qi in zip(p, q)), F.lit(0.0))


def divergences(df: DataFrame, pred: list[str], actual: list[str]) -> DataFrame:
    """KL (predicted || actual), JS and total variation per row."""
    p = [F.col(c) for c in pred]
    a = [F.col(c) for c in actual]
    m = [(pi + ai) / 2 for pi, ai in zip(p, a)]
    return df.select(
        "*", kl_bits(p, a).alias("kl"), ((kl_bits(p, m) + kl_bits(a, m)) / 2).alias("js"),
        (sum((F.abs(pi - ai) for pi, ai in zip(p, a)), F.lit(0.0)) / 2).alias("tvd"))


def regression_errors(df: DataFrame, actual: str, predicted: str, actual_low: str,
                      predicted_low: str) -> DataFrame:
    """MAE, RMSE, MAPE (falling back to the low share where actual high is
    0) and R2 over the rows."""
    a, p = F.col(actual), F.col(predicted)
    err = F.when(a == 0, F.abs(F.try_divide(F.col(actual_low) - F.col(predicted_low), F.col(actual_low)))) \
        .otherwise(F.abs(F.try_divide(a - p, a))) * 100
    stats = df.agg(F.avg(F.abs(a - p)).alias("mae"), F.sqrt(F.avg((a - p) ** 2)).alias("rmse"),
                   F.avg(err).alias("mape"), F.sum((a - p) ** 2).alias("_sse"),
                   F.avg(a).alias("_ma"))
    ss = with_totals(df, stats).agg(F.sum((a - F.col("_ma")) ** 2).alias("_sst"))
    r = with_totals(stats, ss)
    r2 = F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)) \
        .otherwise(1 - F.col("_sse") / F.col("_sst"))
    return r.select("mae", "rmse", "mape", r2.alias("r2"))
