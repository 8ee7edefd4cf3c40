"""Leave-one-group-out statistics and cluster evaluation against pandas /
NumPy brute force on invented rows (ties, nulls, a null group)."""

import math

import numpy as np
import pandas as pd
import pytest

from bibliospark.operators.evaluate import (
    calinski_harabasz, davies_bouldin, divergences, name_clusters, predicted_shares,
    regression_errors,
)
from bibliospark.operators.silhouette import silhouette


@pytest.fixture(scope="module")
def grouped(spark):
    rng = np.random.default_rng(5)
    n = 400
    g = rng.choice([1, 2, 3, 4, None], n, p=[0.4, 0.2, 0.2, 0.1, 0.1])
    v = rng.integers(0, 12, n).astype(float)
    v[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"ukprn": g, "feature": "f", "value": v})
    rows = [(None if x is None else int(x), "f", None if np.isnan(y) else float(y))
            for x, y in zip(g, v)]
    return pdf, spark.createDataFrame(rows, "ukprn long, feature string, value double")


def assert_scaled(table, got, scale):
    assert len(got) == 90 * 3 * 3
    for (fold, feature), rows in got.groupby(["fold", "feature"]):
        train = table[feature][table.ukprn != fold]
        want = scale(table[feature].fillna(train.median()), train.fillna(train.median()))
        rows = rows.set_index("output_id").sort_index()
        assert np.allclose(rows.scaled, want)
        assert ((rows.role == "test") == (table.ukprn == fold)).all()


def _points():
    rng = np.random.default_rng(2)
    a = np.round(rng.normal(0, 1, (40, 2)), 1)
    b = np.round(rng.normal(2, 1, (25, 2)), 1)
    x = np.vstack([a, b, a[:5]])  # repeated points count
    lab = np.array([0] * 40 + [1] * 25 + [0] * 5)
    return x, lab


def _frame(spark, x, lab):
    return spark.createDataFrame([(float(p[0]), float(p[1]), int(l)) for p, l in zip(x, lab)],
                                 "a double, b double, label int")


def test_silhouette_davies_bouldin_calinski(spark):
    x, lab = _points()
    df = _frame(spark, x, lab)
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        same = lab == lab[i]
        a = d[i, same].sum() / (same.sum() - 1)
        b = d[i, ~same].mean()
        s.append((b - a) / max(a, b))
    assert math.isclose(silhouette(df, ["a", "b"]).first().silhouette, np.mean(s), rel_tol=1e-9)
    cents = np.array([x[lab == k].mean(0) for k in (0, 1)])
    sk = [np.sqrt(((x[lab == k] - cents[k]) ** 2).sum(1)).mean() for k in (0, 1)]
    db = (sk[0] + sk[1]) / np.sqrt(((cents[0] - cents[1]) ** 2).sum())
    assert math.isclose(davies_bouldin(df, ["a", "b"]).first().davies_bouldin, db, rel_tol=1e-9)
    w = sum(((x[lab == k] - cents[k]) ** 2).sum() for k in (0, 1))
    bb = sum((lab == k).sum() * ((cents[k] - x.mean(0)) ** 2).sum() for k in (0, 1))
    ch = (bb / 1) / (w / (len(x) - 2))
    assert math.isclose(calinski_harabasz(df, ["a", "b"]).first().calinski_harabasz, ch, rel_tol=1e-9)


def test_naming_tie_goes_to_cluster_one_and_shares(spark):
    rows = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (2, 0), (2, 1)], "ukprn long, cluster int")
    high = spark.createDataFrame([(1,)], "ukprn long")
    naming = {r.cluster: r.label for r in name_clusters(rows, high).collect()}
    assert naming == {0: "low", 1: "high"}
    # clusters 0,0,1,1,1 with 1 = high give 60 % high, by cluster id
    ids = spark.createDataFrame([(0,), (0,), (1,), (1,), (1,)], "cluster int")
    got = {r.label: r.pct for r in predicted_shares(ids, name_clusters(
        ids.selectExpr("1L as ukprn", "cluster"), high)).collect()}
    assert got == {"high": 60.0, "low": 40.0}


def test_divergences_and_regression_errors(spark):
    df = spark.createDataFrame([(0.8, 0.2, 0.7, 0.3), (0.5, 0.5, 0.5, 0.5), (1.0, 0.0, 0.6, 0.4)],
                               "p0 double, p1 double, a0 double, a1 double")
    rows = divergences(df, ["p0", "p1"], ["a0", "a1"]).collect()

    def kl(p, q):
        return sum(pi * math.log2(pi / (qi + 1e-8) + 1e-8) for pi, qi in zip(p, q))
    for r in rows:
        p, a = (r.p0, r.p1), (r.a0, r.a1)
        m = [(x + y) / 2 for x, y in zip(p, a)]
        assert math.isclose(r.kl, kl(p, a), abs_tol=1e-12)
        assert math.isclose(r.js, (kl(p, m) + kl(a, m)) / 2, abs_tol=1e-12)
        assert math.isclose(r.tvd, sum(abs(x - y) for x, y in zip(p, a)) / 2, abs_tol=1e-12)
    errs = spark.createDataFrame([(80.0, 70.0, 20.0, 30.0), (0.0, 10.0, 100.0, 90.0), (50.0, 50.0, 50.0, 50.0)],
                                 "a double, p double, al double, pl double")
    e = regression_errors(errs, "a", "p", "al", "pl").first()
    a, p = np.array([80.0, 0.0, 50.0]), np.array([70.0, 10.0, 50.0])
    assert math.isclose(e.mae, np.mean(abs(a - p)))
    assert math.isclose(e.rmse, math.sqrt(np.mean((a - p) ** 2)))
    assert math.isclose(e.mape, np.mean([abs(10 / 80) * 100, abs(10 / 100) * 100, 0.0]))
    assert math.isclose(e.r2, 1 - ((a - p) ** 2).sum() / ((a - a.mean()) ** 2).sum())


def test_squared_silhouette_matches_brute_force(spark):
    """Squared-Euclidean silhouette against all pairwise distances, on
    made-up points with a repeated point and a singleton label."""
    from bibliospark.operators.evaluate import silhouette_squared

    rng = np.random.default_rng(9)
    x = np.round(np.vstack([rng.normal(0, 1, (30, 2)), rng.normal(2, 1, (25, 2)), [[2.0, 2.0]], [[5.0, 5.0]]]), 2)
    x = np.vstack([x, x[:1]])
    lab = np.array([0] * 30 + [1] * 26 + [2] + [0])
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, lab)],
                               "a double, b double, label int")
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    got = silhouette_squared(df, ["a", "b"]).first().silhouette_squared
    assert math.isclose(got, np.mean(s), rel_tol=1e-9)
