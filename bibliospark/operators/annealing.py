"""Size-constrained clustering by deterministic annealing, fitted as
distributed aggregate passes.

Points arrive compressed: one row per distinct feature vector with a weight
``w``. Many models are fitted at once over one table of raw points: each fills,
shifts and scales them for itself, and takes those of its own ``group`` or of
all others. At temperature T a point belongs to cluster j with

    p_ij = eta_j exp(-d(x_i, c_j) / T) / sum_l eta_l exp(-d(x_i, c_l) / T).

Sums over the points say how large the soft clusters are and where their
means lie. The weights eta are set so that sizes equal the target shares, and
every centre moves to the p-weighted mean.

The models are first cooled on a summary of the points, the means of at most
``SUMMARY_CELLS`` cells. A pass over all points then tells how far the summary's
sums are off, and the models settle again with that correction, until a pass
finds sizes and centres standing still. A few passes do, whatever the number
of points, and no task or driver ever holds the points of a model.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibliospark.session import checkpointed

# The passes run this module's functions on the Python workers; they
# travel by value, so executors need only pyspark, numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPS = 1e-8
DEFAULT_TEMPERATURES = (1.0, 0.5, 0.25, 0.125, 0.0625, 0.05)
METRICS = ("euclidean", "sqeuclidean", "manhattan")


@dataclass
class AnnealingConfig:
    k: int = 2
    max_iters: int = 200  # steps per temperature
    temperatures: tuple[float, ...] = DEFAULT_TEMPERATURES
    tol: float = 1e-3
    seed: int = 42
    metric: str = "euclidean"

    def __post_init__(self):
        if not isinstance(self.k, int) or self.k < 1:
            raise ValueError("k must be an integer >= 1")
        if not isinstance(self.max_iters, int) or self.max_iters < 1:
            raise ValueError("max_iters must be an integer >= 1")
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}")
        if not self.temperatures or any(t <= 0 for t in self.temperatures):
            raise ValueError("temperatures must be positive")


def validate_shares(shares, k: int) -> np.ndarray:
    arr = np.asarray(shares, dtype=float)
    if arr.shape != (k,):
        raise ValueError("one share per cluster is required")
    if round(float(arr.sum()), 10) != 1:
        raise ValueError("shares must sum to 1")
    return arr


@dataclass
class FoldState:
    lam: np.ndarray
    n: float
    centers: np.ndarray
    eta: np.ndarray
    beta: float = 1.0
    iterations: int = 0


def distance_columns(cols: list[str], centre: list[Column], metric: str) -> Column:
    diffs = [F.col(c) - m for c, m in zip(cols, centre)]
    if metric == "manhattan":
        return sum((F.abs(d) for d in diffs), F.lit(0.0))
    sq = sum((d * d for d in diffs), F.lit(0.0))
    return sq if metric == "sqeuclidean" else F.sqrt(sq)


class _Terms:
    """Column expressions of one pass against the joined state columns."""

    def __init__(self, cols: list[str], k: int, metric: str):
        d = len(cols)
        self.cols, self.k = cols, k
        self.centre = [[F.col(f"_c{j}_{f}") for f in range(d)] for j in range(k)]
        self.dist = [distance_columns(cols, self.centre[j], metric) for j in range(k)]
        # relative to the nearest centre, so that far points do not underflow
        nearest = F.least(*self.dist) if k > 1 else self.dist[0]
        self.e = [F.exp(-F.col("_beta") * (self.dist[j] - nearest)) for j in range(k)]

    def eta_sums(self) -> list[Column]:
        s = F.greatest(sum((self.e[j] * F.col(f"_eta{j}") for j in range(self.k)), F.lit(0.0)),
                       F.lit(EPS))
        p = F.col("w") / F.col("_n")
        return [F.sum(p * self.e[j] / s).alias(f"_a{j}") for j in range(self.k)]

    def gibbs(self) -> list[Column]:
        tot = F.greatest(sum((self.e[j] * F.col(f"_eta{j}") for j in range(self.k)), F.lit(0.0)),
                         F.lit(EPS))
        return [self.e[j] * F.col(f"_eta{j}") / tot for j in range(self.k)]

    @staticmethod
    def argmax(values: list[Column]) -> Column:
        best = F.lit(0)
        top = values[0]
        for j in range(1, len(values)):
            better = values[j] > top
            best = F.when(better, F.lit(j)).otherwise(best)
            top = F.greatest(top, values[j])
        return best


def state_table(spark: SparkSession, states: dict, d: int, k: int) -> DataFrame:
    """The fitted models as a table with one row per fold."""
    rows = []
    for fold, st in states.items():
        row = {"fold": fold, "_beta": float(st.beta), "_n": float(st.n)}
        for j in range(k):
            row[f"_eta{j}"] = float(st.eta[j])
            for f in range(d):
                row[f"_c{j}_{f}"] = float(st.centers[j, f])
        rows.append(row)
    schema = T.StructType(
        [T.StructField("fold", T.LongType())]
        + [T.StructField(n, T.DoubleType()) for n in ["_beta", "_n"]]
        + [T.StructField(f"_eta{j}", T.DoubleType()) for j in range(k)]
        + [T.StructField(f"_c{j}_{f}", T.DoubleType()) for j in range(k) for f in range(d)])
    pdf = pd.DataFrame(rows, columns=[f.name for f in schema.fields])
    return spark.createDataFrame(pdf, schema)


#: Compressed points that one task of a pass reads, points times models that it
#: evaluates, models that it fits to the summary, and cells of the summary.
ROWS_PER_TASK = 200_000
STEPS_PER_TASK = 2_000_000
MODELS_PER_TASK = 8
SUMMARY_CELLS = 4_096
#: Passes after which a fit takes short steps, and after which it is given up.
LONG_PASSES = 10
MAX_PASSES = 150


@dataclass
class Models:
    """What tells models over the same points apart, one row each."""

    group: np.ndarray  # the group that the model is about
    shares: np.ndarray  # models x k
    fill: np.ndarray  # models x features: value for nulls, then shift and scale
    shift: np.ndarray
    scale: np.ndarray
    leave_out: bool  # fitted to all other groups instead of its own

    def __len__(self) -> int:
        return len(self.group)

    def points(self, m: int, raw: np.ndarray) -> np.ndarray:
        return (np.where(np.isnan(raw), self.fill[m], raw) - self.shift[m]) / self.scale[m]


def model_parts(rows: pd.DataFrame, models: Models) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of ``rows`` (of ``shared_points``) with the numbers of the models
    that they concern, and what each row weighs in the points that these models
    are fitted to and in those that they leave out.

    A model that leaves a group out is fitted to all points minus its group's:
    rows that stand for all groups count, and its own group's count negative.
    """
    whole, group, w = rows["whole"].to_numpy(bool), rows["group"].to_numpy(float), rows["w"].to_numpy(float)
    if whole.any():
        yield rows[whole], np.arange(len(models)), w[whole], np.zeros(whole.sum())
    for g in np.unique(group[~whole & ~np.isnan(group)]):
        own, about = ~whole & (group == g), np.flatnonzero(models.group == g)
        if len(about):
            yield rows[own], about, (-w[own] if models.leave_out else w[own]), w[own] * models.leave_out


def model_sums(points: DataFrame, cols: list[str], models: Models, width: int,
               each: Callable[[int, np.ndarray, pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over all points of the ``width`` values of ``each(m, x, rows, fitted,
    left)`` for every model m: x are its scaled points, ``rows`` the columns of
    ``points``, then their weights among the fitted and the left-out points."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, met = np.zeros((len(models), width)), np.zeros(len(models), bool)
        for batch in batches:
            for rows, about, fitted, left in model_parts(batch, models):
                raw = rows[cols].to_numpy(float)
                met[about] = True
                for m in about:
                    sums[m] += each(m, models.points(m, raw), rows, fitted, left)
        yield pd.DataFrame(sums[met], columns=names).assign(m=np.flatnonzero(met))[["m", *names]]

    names = [f"s{i}" for i in range(width)]
    found = points.mapInPandas(run, "m int, " + ", ".join(f"{n} double" for n in names)) \
        .groupBy("m").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    out = np.zeros((len(models), width))
    out[found["m"]] = found[names]
    return out


def for_models(spark: SparkSession, chosen: np.ndarray, work: Callable[[int], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """(m, work(m)) of the ``chosen`` models, worked out by tasks."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            at = chosen[rows["id"].to_numpy()]
            yield pd.DataFrame({"m": at, "found": [work(m).ravel() for m in at]})

    tasks = -(-len(chosen) // MODELS_PER_TASK)
    for r in spark.range(0, len(chosen), 1, tasks).mapInPandas(run, "m int, found array<double>").collect():
        yield r["m"], np.array(r["found"])


def distance_sums(x: np.ndarray, centres: np.ndarray, each: Callable[[np.ndarray], np.ndarray] = np.square) -> np.ndarray:
    """Sums over the features of ``each`` difference (squared) between points and
    centres. One feature at a time and the longer side innermost, which is several
    times faster than one array of all differences."""
    if centres.ndim == 2 and len(centres) < len(x):
        return sum(each(x[:, f] - centres[:, f, None]) for f in range(x.shape[1])).T
    return sum(each(x[:, f, None] - centres[..., f]) for f in range(x.shape[1]))


def attraction(x: np.ndarray, centres: np.ndarray, beta: float, metric: str) -> np.ndarray:
    """exp(-distance / T) of points to centres (the same for all, or each
    point's own), relative to the nearest one, so that far points do not underflow."""
    dist = distance_sums(x, centres, np.abs if metric == "manhattan" else np.square)
    if metric == "euclidean":
        dist = np.sqrt(dist)
    return np.exp(-beta * (dist - dist.min(1, keepdims=True)))


def soft_sums(x: np.ndarray, w: np.ndarray, centres: np.ndarray, eta: np.ndarray,
              beta: float, metric: str) -> np.ndarray:
    """For each cluster j the sums of ``w p_j`` and ``w p_j x``."""
    p = attraction(x, centres, beta, metric) * eta
    p = p / p.sum(1, keepdims=True)
    return (w[:, None] * p).T @ np.column_stack([np.ones(len(x)), x])


def balanced_weights(e: np.ndarray, w: np.ndarray, share: np.ndarray, eta: np.ndarray) -> np.ndarray:
    """Cluster weights with which the soft clusters of points with attractions
    ``e`` have the sizes ``share``: Newton steps, halved where they overshoot."""
    def gap_at(log: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = e * np.exp(log - log.max())
        p = p / np.maximum(p.sum(1, keepdims=True), 1e-300)
        return share - w @ p, p

    log = np.log(np.maximum(eta, 1e-300))
    gap, p = gap_at(log)
    for _ in range(100):
        if np.abs(gap).max() < 1e-8:
            break
        step = np.linalg.solve(np.diag(w @ p) - (w[:, None] * p).T @ p + 1e-9 * np.eye(len(share)), gap)
        step *= min(1.0, 5 / np.abs(step).max())
        for _ in range(20):
            new, new_p = gap_at(log + step)
            if np.abs(new).sum() < np.abs(gap).sum():
                break
            step = step / 2
        log, gap, p = log + step, new, new_p
    weights = np.maximum(np.exp(log - log.max()), 1e-300)
    return weights / weights.sum()


def _means(sums: np.ndarray, share: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """Means of the soft clusters from their sums per point, and how far
    sizes and centres are from standing still."""
    means = sums[:, 1:] / np.maximum(sums[:, 0], EPS)[:, None]
    return means, max(float(np.abs(means - centres).max()), float(np.abs(share - sums[:, 0]).max()))


def summary(points: DataFrame, cols: list[str], by_group: bool) -> pd.DataFrame:
    """Means and weights of the cells between quantiles of every feature, at
    most about ``SUMMARY_CELLS`` of them; nulls have cells of their own."""
    parts = max(2, int(SUMMARY_CELLS ** (1 / len(cols))))
    probs = [i / parts for i in range(1, parts)]
    cuts = points.agg(*[F.percentile_approx(c, probs, 1_000).alias(c) for c in cols]).first()
    keys = [F.when(F.col(c).isNotNull(), sum((F.when(F.col(c) > float(v), 1).otherwise(0)
                                              for v in sorted(set(cuts[c] or []))), F.lit(0))).alias(f"_k{i}")
            for i, c in enumerate(cols)]
    key = ["group"] * by_group + [f"_k{i}" for i in range(len(cols))]
    return points.select("*", *keys).groupBy(*key).agg(
        F.sum("w").alias("w"), *[(F.sum(F.col("w") * F.col(c)) / F.sum("w")).alias(c) for c in cols]
    ).toPandas().sort_values(key, ignore_index=True)


def fit_models(points: DataFrame, cols: list[str], models: Models, config: AnnealingConfig,
               initial: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Centres (models x k x features), weights eta (models x k), the number
    of points of each model, and of passes over ``points`` (``shared_points``).

    ``initial`` gives starting centres; else they are drawn from the summary.
    Raises if a fit doesn't settle.
    """
    beta, tol, shares = 1 / config.temperatures[-1], config.tol, models.shares
    rough = summary(points.where("not whole"), cols, not models.leave_out)
    raw, weights = rough[cols].to_numpy(float), rough["w"].to_numpy(float)
    groups = None if models.leave_out else rough["group"].to_numpy(float)

    def cells(m: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(None) if models.leave_out else groups == models.group[m]
        return models.points(m, raw[own]), weights[own] / weights[own].sum()

    def settled(x: np.ndarray, w: np.ndarray, share: np.ndarray, centres: np.ndarray, eta: np.ndarray, beta: float,
                off: np.ndarray, steps: int = config.max_iters) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(steps):
            target = np.maximum(share - off[:, 0], EPS)
            eta = balanced_weights(attraction(x, centres, beta, config.metric), w, target / target.sum(), eta)
            means, error = _means(soft_sums(x, w, centres, eta, beta, config.metric) + off, share, centres)
            if error < tol / 10:
                break
            centres = means
        return centres, eta

    # a model's state: for every cluster its centre, its weight and how far the summary's sums are off
    d = len(cols)
    state = np.zeros((len(models), config.k, 2 * d + 2))

    def cooled(m: int) -> np.ndarray:
        (x, w), none = cells(m), np.zeros((config.k, 1 + d))
        rng = np.random.default_rng(config.seed)
        centres = x[np.resize(rng.permutation(len(x)), config.k)] if initial is None else initial[m]
        eta, apart = shares[m], rng.normal(size=centres.shape)
        for temperature in config.temperatures:
            # centres that met can part again
            centres, eta = settled(x, w, shares[m], centres + 10 * tol * apart, eta, 1 / temperature, none)
        return np.column_stack([centres, eta, none])

    def each(m: int, x: np.ndarray, rows: pd.DataFrame, w: np.ndarray, left: np.ndarray) -> np.ndarray:
        return np.append(soft_sums(x, w, state[m, :, :d], state[m, :, d], beta, config.metric).ravel(), w.sum())

    def corrected(m: int) -> np.ndarray:
        (x, w), centres, eta, off = cells(m), state[m, :, :d], state[m, :, d], state[m, :, d + 1:]
        off = off + parts[m] * (full[m] - soft_sums(x, w, centres, eta, beta, config.metric) - off)
        new, weights = settled(x, w, shares[m], centres, eta, beta, off, 1 if short else config.max_iters)
        if short:
            new, weights = centres + paces[m] * (new - centres), eta * (weights / eta) ** paces[m]
        return np.column_stack([new, weights / weights.sum(), off])

    def update(chosen: np.ndarray, work: Callable[[int], np.ndarray]) -> None:
        for m, found in list(for_models(points.sparkSession, chosen, work)):
            state[m] = found.reshape(state[m].shape)

    update(np.arange(len(models)), cooled)
    parts, last = np.ones(len(models)), np.full(len(models), np.inf)
    short, paces = False, np.full(len(models), 0.5)
    for passes in range(1, MAX_PASSES + 1):
        sums = model_sums(points, cols, models, config.k * (1 + d) + 1, each)
        n = sums[:, -1]
        full = (sums[:, :-1] / n[:, None]).reshape(len(models), config.k, 1 + d)
        error = np.array([_means(full[m], shares[m], state[m, :, :d])[1] for m in range(len(models))])
        moving = error >= tol
        if not moving.any():
            return state[:, :, :d], state[:, :, d], n, passes
        if passes <= LONG_PASSES:
            # going back and forth: follow the correction less
            parts = np.where(moving & (error > 0.7 * last), np.maximum(0.6 * parts, 0.1), parts)
        else:
            # the correction holds near the centres it was measured at: follow it in full,
            # but for one step, and for less of it where that overshoots
            parts[:] = 1
            if short:
                paces = np.where(error > 0.98 * last, np.maximum(0.7 * paces, 0.03), np.minimum(1.1 * paces, 1))
            short = True
        last = np.where(moving, error, last)
        update(np.flatnonzero(moving), corrected)
    raise ArithmeticError(f"the clusters still move after {MAX_PASSES} passes")


def shared_points(points: DataFrame, models: int = 0) -> DataFrame:
    """``points`` (group, w and what tells them apart) written once, in parts that
    a task of a pass can take, as rows that are not ``whole``.

    With a number of ``models`` that leave a group out, there are also rows that
    are ``whole``: equal points of all groups as one. Every model evaluates these
    and its own group's points, instead of the points of every group.
    """
    rows = points.withColumn("whole", F.lit(False))
    rows = rows.repartitionByRange(1 + points.count() // ROWS_PER_TASK, "group", F.hash(*points.columns))
    rows = rows.sortWithinPartitions("group")  # so that a batch concerns few models
    if models:
        same = [c for c in points.columns if c not in ("group", "w")]
        whole = checkpointed(points.groupBy(*same).agg(F.sum("w").alias("w")))
        rows = rows.unionByName(whole.repartition(1 + whole.count() * models // STEPS_PER_TASK).withColumn(
            "whole", F.lit(True)), allowMissingColumns=True)
    return checkpointed(rows)


def fit(points: DataFrame, cols: list[str], shares: dict, config: AnnealingConfig,
        initial: dict | None = None) -> dict:
    """Fit one model per fold, each to its own points. ``points``: (fold,
    cols..., w) with w > 0; ``shares``: fold -> array of k target shares;
    ``initial``: optional fold -> k x d starting centres. Returns fold ->
    FoldState."""
    points = shared_points(points.select(F.col("fold").alias("group"), *cols, "w"))
    folds = np.array(sorted(r[0] for r in points.select("group").distinct().collect()))
    if not len(folds):
        return {}
    plain = np.zeros((len(folds), len(cols)))
    models = Models(folds, np.stack([validate_shares(shares[f], config.k) for f in folds]),
                    plain, plain, plain + 1, leave_out=False)
    starts = None if initial is None else np.stack([np.asarray(initial[f], float) for f in folds])
    centres, eta, n, passes = fit_models(points, cols, models, config, starts)
    return {int(f): FoldState(lam=models.shares[i], n=n[i], centers=centres[i], eta=eta[i],
                              beta=1 / config.temperatures[-1], iterations=passes)
            for i, f in enumerate(folds)}


def label_points(points: DataFrame, cols: list[str], states: dict, config: AnnealingConfig) -> DataFrame:
    """The cluster that each point belongs to most (the first of equal ones)."""
    k, d = config.k, len(cols)
    terms = _Terms(cols, k, config.metric)
    sdf = state_table(points.sparkSession, states, d, k)
    joined = points.join(F.broadcast(sdf), "fold")
    return joined.withColumn("label", _Terms.argmax(terms.gibbs())).select(*points.columns, "label")


def predict(points: DataFrame, cols: list[str], states: dict, config: AnnealingConfig) -> DataFrame:
    """Batch prediction: the new batch re-solves eta once with its own
    uniform weights against the fitted centres, eta and beta, then takes the
    argmax of the soft assignment. A row's label depends on its batch, so
    this is an aggregate plus a map, never a per-row function."""
    spark = points.sparkSession
    k, d = config.k, len(cols)
    terms = _Terms(cols, k, config.metric)
    totals = points.groupBy("fold").agg(F.sum("w").alias("_bn"))
    sdf = state_table(spark, states, d, k).join(totals, "fold").withColumn("_n", F.col("_bn")).drop("_bn")
    joined = points.join(F.broadcast(sdf), "fold")
    sums = joined.groupBy("fold").agg(*terms.eta_sums())
    lam = spark.createDataFrame(
        [(int(f), *[float(x) for x in st.lam]) for f, st in states.items()],
        T.StructType([T.StructField("fold", T.LongType())]
                     + [T.StructField(f"_l{j}", T.DoubleType()) for j in range(k)]))
    eta = sums.join(lam, "fold").select(
        "fold", *[(F.col(f"_l{j}") / F.greatest(F.col(f"_a{j}"), F.lit(EPS))).alias(f"_new{j}")
                  for j in range(k)])
    j2 = joined.join(F.broadcast(eta), "fold")
    for j in range(k):
        j2 = j2.withColumn(f"_eta{j}", F.col(f"_new{j}"))
    return j2.withColumn("label", _Terms.argmax(terms.gibbs())).select(*points.columns, "label")


def centres_frame(spark: SparkSession, states: dict, cols: list[str]) -> DataFrame:
    rows = []
    for f, st in states.items():
        for j in range(st.centers.shape[0]):
            rows.append((int(f), j, [float(v) for v in st.centers[j]], int(st.iterations),
                         float(st.beta)))
    return spark.createDataFrame(rows, "fold long, cluster int, centre array<double>, "
                                       "iterations int, beta double")


def inertia_bcss(labelled: DataFrame, cols: list[str], states: dict) -> DataFrame:
    """Inertia sum w |x - c_label|^2 and BCSS sum_j n_j |c_j - mean|^2,
    both against the model centres (not label means)."""
    spark = labelled.sparkSession
    k = next(iter(states.values())).centers.shape[0]
    sdf = state_table(spark, states, len(cols), k)
    j = labelled.join(F.broadcast(sdf), "fold")
    sq = [sum(((F.col(c) - F.col(f"_c{jj}_{f}")) ** 2 for f, c in enumerate(cols)), F.lit(0.0))
          for jj in range(k)]
    own = F.lit(0.0)
    for jj in range(k):
        own = F.when(F.col("label") == jj, sq[jj]).otherwise(own)
    per = j.groupBy("fold").agg(
        F.sum(F.col("w") * own).alias("inertia"), F.sum("w").alias("_n"),
        *[F.sum(F.col("w") * F.col(c)).alias(f"_m{f}") for f, c in enumerate(cols)],
        *[F.sum(F.when(F.col("label") == jj, F.col("w")).otherwise(0.0)).alias(f"_n{jj}")
          for jj in range(k)],
        *[F.first(F.col(f"_c{jj}_{f}")).alias(f"_c{jj}_{f}") for jj in range(k) for f in range(len(cols))])
    bc = sum((F.col(f"_n{jj}") * sum(((F.col(f"_c{jj}_{f}") - F.col(f"_m{f}") / F.col("_n")) ** 2
                                        for f in range(len(cols))), F.lit(0.0))
              for jj in range(k)), F.lit(0.0))
    return per.select("fold", "inertia", bc.alias("bcss"))


def rebalance_two(labelled: DataFrame, cols: list[str], states: dict, shares: dict) -> DataFrame:
    """Move the farthest points of the over-full cluster to the other one so
    that the counts equal round-half-even(lambda_j n) exactly (k = 2).

    Points are weighted; the boundary point may be split. The order by
    distance comes from distributed value positions, not a fold-wide sort.
    """
    from bibliospark.operators.ranking import cumulative_positions

    spark = labelled.sparkSession
    sdf = state_table(spark, states, len(cols), 2)
    j = labelled.join(F.broadcast(sdf), "fold")
    dist = F.lit(0.0)
    for jj in range(2):
        dj = F.sqrt(sum(((F.col(c) - F.col(f"_c{jj}_{f}")) ** 2 for f, c in enumerate(cols)), F.lit(0.0)))
        dist = F.when(F.col("label") == jj, dj).otherwise(dist)
    j = j.withColumn("_neg", -dist).select(*labelled.columns, "_neg")
    counts = labelled.groupBy("fold").agg(
        F.sum("w").alias("_n"), F.sum(F.when(F.col("label") == 0, F.col("w")).otherwise(0.0)).alias("_n0"))
    sh = spark.createDataFrame([(int(f), float(np.asarray(v)[0])) for f, v in shares.items()],
                               "fold long, _l0 double")
    plan = counts.join(sh, "fold").withColumn("_e0", F.bround(F.col("_l0") * F.col("_n"), 0)) \
        .withColumn("_big", F.when(F.col("_n0") > F.col("_e0"), 0).otherwise(1)) \
        .withColumn("_excess", F.abs(F.col("_n0") - F.col("_e0")))
    cand = j.join(F.broadcast(plan.select("fold", "_big", "_excess")), "fold") \
        .where(F.col("label") == F.col("_big"))
    hist = cand.groupBy("fold", "_neg").agg(F.sum("w").alias("n"))
    pos = cumulative_positions(hist.withColumn("n", F.col("n")), "_neg", ["fold"]) \
        .select("fold", "_neg", F.col("start").alias("_s"), F.col("end").alias("_e"))
    moved = j.join(F.broadcast(plan.select("fold", "_big", "_excess")), "fold") \
        .join(pos, ["fold", "_neg"], "left")
    # share of each tied group that moves: whole groups before the boundary
    take = F.greatest(F.lit(0.0), F.least(F.col("_e"), F.col("_excess")) - F.col("_s") + 1)
    frac = F.when(F.col("label") != F.col("_big"), F.lit(0.0)).otherwise(
        F.coalesce(take / (F.col("_e") - F.col("_s") + 1), F.lit(0.0)))
    moved = moved.withColumn("_frac", frac)
    stay = moved.select(*labelled.columns[:-1], (F.col("w") * (1 - F.col("_frac"))).alias("_w2"),
                        "label").where(F.col("_w2") > 0)
    go = moved.where(F.col("_frac") > 0).select(*labelled.columns[:-1],
                                                 (F.col("w") * F.col("_frac")).alias("_w2"),
                                                 (1 - F.col("label")).alias("label"))
    out = stay.unionByName(go)
    return out.drop("w").withColumnRenamed("_w2", "w").select(*labelled.columns)
