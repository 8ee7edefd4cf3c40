"""Annealing against a slowly cooled NumPy run of the same model,
compression invariance, prediction, rebalancing and model sums."""

import numpy as np
import pytest

from bibliospark.operators import annealing as da


def _slow_fit(x, lam, centres, final=0.05):
    """The same model cooled slowly: sizes are solved at every step."""
    lam = np.asarray(lam, dtype=float)
    eta, temperature = lam.copy(), 1.0
    while True:
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1))
        e = np.exp(-(d - d.min(1, keepdims=True)) / temperature)
        for _ in range(50):
            eta = lam / (e / (e * eta).sum(1, keepdims=True)).mean(0)
            eta /= eta.sum()
        p = e * eta / (e * eta).sum(1, keepdims=True)
        moved = p.T @ x / p.sum(0)[:, None]
        if temperature == final and np.abs(moved - centres).max() < 1e-6:
            return moved
        centres, temperature = moved, max(final, temperature * 0.995)


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(11)
    x = np.round(np.vstack([rng.normal(0, 1, (120, 2)), rng.normal(3, 0.5, (40, 2))]), 1)
    return x


def _frame(spark, x, w=None, fold=0):
    w = np.ones(len(x)) if w is None else w
    return spark.createDataFrame([(fold, float(a), float(b), float(c)) for (a, b), c in zip(x, w)],
                                 "fold long, x double, y double, w double")


def test_fit_equals_slow_cooling(spark, cloud):
    start = cloud[[0, 150]]
    states = da.fit(_frame(spark, cloud), ["x", "y"], {0: [0.73, 0.27]}, da.AnnealingConfig(),
                    initial={0: start})
    assert np.allclose(states[0].centers, _slow_fit(cloud, [0.73, 0.27], start), atol=0.03)


def test_compressed_points_and_folds_fit_the_same(spark, cloud):
    uniq, counts = np.unique(cloud, axis=0, return_counts=True)
    points = _frame(spark, cloud, fold=1).unionByName(_frame(spark, uniq, counts, fold=7))
    states = da.fit(points, ["x", "y"], {1: [0.7, 0.3], 7: [0.7, 0.3]}, da.AnnealingConfig())
    assert np.allclose(states[1].centers, states[7].centers, atol=1e-6)


def test_five_equal_clusters(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 3, (200, 2))
    cfg = da.AnnealingConfig(k=5)
    points = _frame(spark, x)
    states = da.fit(points, ["x", "y"], {0: [0.2] * 5}, cfg)
    sizes = da.label_points(points, ["x", "y"], states, cfg).groupBy("label").count().collect()
    assert len(sizes) == 5 and all(abs(r["count"] - 40) <= 8 for r in sizes)


def test_fits_that_overshoot_settle(spark, monkeypatch):
    """A rough summary of points in few rows, whose corrections go back and forth."""
    monkeypatch.setattr(da, "SUMMARY_CELLS", 100)
    tables = {}
    for seed in (10, 15, 16):
        rng = np.random.default_rng(seed)
        x = np.round(rng.normal(0, 1, 3000), 3)
        y = rng.choice([-2.5, -2.2, -1.8, -1.2, -0.3, 0.7], 3000, p=[.05, .05, .05, .1, .15, .6])
        tables[seed] = np.column_stack([x, y]), np.exp(rng.normal(0, 1, 3000))
    rows = [(f, *map(float, p), float(v)) for f, (x, w) in tables.items() for p, v in zip(x, w)]
    states = da.fit(spark.createDataFrame(rows, "fold long, x double, y double, w double"), ["x", "y"],
                    {f: [0.2] * 5 for f in tables}, da.AnnealingConfig(k=5))
    for f, (x, w) in tables.items():
        sums = da.soft_sums(x, w / w.sum(), states[f].centers, states[f].eta, states[f].beta, "euclidean")
        assert np.allclose(sums[:, 0], 0.2, atol=2e-3)
        assert np.allclose(sums[:, 1:] / sums[:, :1], states[f].centers, atol=2e-3)


def test_config_validation():
    with pytest.raises(ValueError):
        da.AnnealingConfig(k=0)
    with pytest.raises(ValueError):
        da.AnnealingConfig(max_iters=0)
    with pytest.raises(ValueError):
        da.validate_shares([0.5, 0.6], 2)
    with pytest.raises(ValueError):
        da.validate_shares([1.0], 2)


def test_predict_rebalance_and_sums(spark, cloud):
    cfg = da.AnnealingConfig(k=2)
    pts = _frame(spark, cloud)
    states = da.fit(pts, ["x", "y"], {0: [0.75, 0.25]}, cfg, initial={0: cloud[[0, 150]]})
    labelled = da.label_points(pts, ["x", "y"], states, cfg).toPandas()
    moved = da.rebalance_two(da.label_points(pts, ["x", "y"], states, cfg), ["x", "y"], states,
                             {0: [0.75, 0.25]}).toPandas()
    per = moved.groupby("label").w.sum()
    assert per[0] == round(0.75 * len(cloud)) and per[1] == len(cloud) - round(0.75 * len(cloud))
    c = states[0].centers
    lab = labelled.label.to_numpy()
    xy = labelled[["x", "y"]].to_numpy()
    inertia = ((xy - c[lab]) ** 2).sum()
    bcss = sum((lab == j).sum() * ((c[j] - xy.mean(0)) ** 2).sum() for j in range(2))
    sums = da.inertia_bcss(da.label_points(pts, ["x", "y"], states, cfg), ["x", "y"], states).first()
    assert np.isclose(sums.inertia, inertia) and np.isclose(sums.bcss, bcss)
    # prediction re-solves eta with the batch's own uniform weights
    batch = _frame(spark, cloud[:30])
    pred = da.predict(batch, ["x", "y"], states, cfg).toPandas()
    st = states[0]
    d = np.sqrt(((cloud[:30, None, :] - st.centers[None]) ** 2).sum(-1))
    e = np.exp(-st.beta * (d - d.min(1, keepdims=True)))
    s = (e * st.eta).sum(1, keepdims=True)
    eta = st.lam / np.maximum((e / s / 30).sum(0), 1e-8)
    want = (e * eta / np.maximum((e * eta).sum(1, keepdims=True), 1e-8)).argmax(1)
    got = pred.sort_values(["x", "y"]).label.to_numpy()
    order = np.lexsort((cloud[:30, 1], cloud[:30, 0]))
    assert (got == want[order]).all()


def test_points_of_a_group_lie_together(spark):
    """A task meets each group once, however its rows arrive."""
    rows = [(i % 7, float(i), 1.0) for i in range(300)]
    points = da.shared_points(spark.createDataFrame(rows, "group long, x double, w double").repartition(5))
    for part in points.select("group").rdd.glom().collect():
        groups = [r["group"] for r in part]
        assert sum(a != b for a, b in zip(groups, groups[1:])) == max(len(set(groups)) - 1, 0)
