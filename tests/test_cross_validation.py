"""The cross-validated models against a pandas and NumPy run that copies the
points for every model, on tables made up for the test."""

import numpy as np
import pandas as pd
import pytest

from bibliospark.operators import annealing as da
from bibliospark.plans import cross_validation as cv
from bibliospark.plans.clustering import CV_FEATURES

K = 2


@pytest.fixture(scope="module")
def outputs():
    rng = np.random.default_rng(12)
    n = 240
    level = rng.integers(0, 2, n)
    return pd.DataFrame({
        "output_id": np.arange(n), "ukprn": rng.choice([10.0, 11.0, 12.0, 13.0, np.nan], n, p=[.4, .3, .15, .1, .05]),
        "normalised_citations": np.where(rng.random(n) < 0.1, np.nan, np.round(rng.normal(2 * level, 0.5), 1)),
        "top_citation_percentile": rng.choice([1.0, 5.0, 10.0], n) + 80 * (1 - level)})


@pytest.fixture(scope="module")
def found(spark, outputs):
    rows = [[None if pd.isna(v) else v for v in r] for r in outputs.astype(object).to_numpy().tolist()]
    rows = [(int(i), None if u is None else int(u), a, b) for i, u, a, b in rows]
    table = spark.createDataFrame(rows + rows[:9], "output_id long, ukprn long, normalised_citations double, top_citation_percentile double")
    enhanced = spark.createDataFrame(
        [(10, 60.0, 40.0), (11, 45.0, 30.0), (12, 20.0, 0.0), (13, 9.0, 11.0)],
        "ukprn long, high_scoring_outputs double, low_scoring_outputs double")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cv, "features_table", lambda *_: table)
        patch.setattr(cv, "build_enhanced_pipeline", lambda *_: enhanced)
        preparations = [(f, s) for f in cv.FILLS for s in cv.SCALINGS]
        models, targets = cv.cross_validate(spark, "", preparations)
        return models, targets, preparations, cv.model_silhouettes(models), cv.output_quality_predictions(spark, "").toPandas()


def prepared(train, rows, fill, scaling):
    out = []
    for c in CV_FEATURES:
        value = {"mean": train[c].mean(), "median": train[c].median(), "mode": train[c].mode().min()}[fill]
        t, r = train[c].fillna(value), rows[c].fillna(value)
        out.append((r - t.min()) / (t.max() - t.min()) if scaling == "minmax" else (r - t.mean()) / t.std(ddof=0))
    return np.stack(out, 1)


def test_models_equal_a_run_on_copied_points(outputs, found):
    models, targets, preparations, silhouettes, _ = found
    shares = {10: 74 / 115, 11: 89 / 140, 12: 114 / 195, 13: 125 / 195}
    assert targets["fold"].tolist() == list(shares)
    for m, (fill, scaling, fold) in enumerate((f, s, i) for f, s in preparations for i in shares):
        train, own = outputs[outputs["ukprn"] != fold], outputs[outputs["ukprn"] == fold]
        x, left = prepared(train, train, fill, scaling), prepared(train, own, fill, scaling)
        centres, share = models.centres[m], np.array([shares[fold], 1 - shares[fold]])
        e = da.attraction(x, centres, 20, "euclidean")
        p = e * models.eta[m] / (e * models.eta[m]).sum(1, keepdims=True)
        assert np.allclose(p.mean(0), share, atol=2e-3)
        assert np.allclose(p.T @ x / p.sum(0)[:, None], centres, atol=2e-3)
        label = p.argmax(1)
        assert models.sizes[m].tolist() == np.bincount(label, minlength=K).tolist()
        high = 0 if (label[train["ukprn"] == 12] == 0).sum() > (label[train["ukprn"] == 12] == 1).sum() else 1
        assert models.high[m] == high
        e = da.attraction(left, centres, 20, "euclidean")
        weights = share / (e / (e * models.eta[m]).sum(1, keepdims=True)).mean(0)
        assert models.own_sizes[m].tolist() == np.bincount((weights * e).argmax(1), minlength=K).tolist()
        distance = np.sqrt(((x[:, None] - x) ** 2).sum(-1))
        same = label[:, None] == label
        a, b = (distance * same).sum(1) / (same.sum(1) - 1), (distance * ~same).sum(1) / (~same).sum(1)
        assert abs(silhouettes[m] - ((b - a) / np.maximum(a, b)).mean()) < 0.02
        assert np.isclose(models.quality["inertia"][m], ((x - centres[label]) ** 2).sum())
        assert np.isclose(models.quality["bcss"][m], (np.bincount(label) * ((centres - x.mean(0)) ** 2).sum(1)).sum())


def test_every_output_of_a_known_institution_has_a_label(outputs, found):
    models, targets, _, _, predictions = found
    own = outputs.dropna(subset=["ukprn"])
    assert sorted(predictions["output_id"]) == own["output_id"].tolist()
    usual = [i for i, p in enumerate((f, s) for f in cv.FILLS for s in cv.SCALINGS) if p == cv.USUAL][0] * len(targets)
    for i, fold in enumerate(targets["fold"]):
        counts = predictions[predictions["ukprn"] == fold]["cluster"].value_counts().reindex(range(K), fill_value=0)
        assert counts.tolist() == models.own_sizes[usual + i].tolist()


def test_models_share_the_equal_points_of_all_groups(spark):
    """Only a model's own group is evaluated besides the distinct points."""
    rows = [(g, float(x), 2.0) for g in range(1, 7) for x in range(5)]
    points = da.shared_points(spark.createDataFrame(rows, "group long, x double, w double"), models=6)
    plain = np.zeros((6, 1))
    models = da.Models(np.arange(1, 7), np.full((6, 1), 1.0), plain, plain, plain + 1, leave_out=True)
    sums = da.model_sums(points, ["x"], models, 4, lambda m, x, rows, fitted, left: np.array(
        [len(x), fitted.sum(), (fitted * x[:, 0]).sum(), left.sum()]))
    assert sums.tolist() == [[10, 50, 100, 10]] * 6


def test_constant_and_empty_features():
    stats = pd.DataFrame({"n": [0, 4], "nulls": [4, 0], "s1": [0.0, 8.0], "s2": [0.0, 16.0], "min": [None, 2.0],
                          "max": [None, 2.0], "mean": [None, 2.0]}).astype(float)
    for scaling, shift in (("standard", 2.0), ("minmax", 2.0)):
        got = cv.scaling_parameters(stats, "mean", scaling)
        assert got[["fill", "shift", "scale"]].to_numpy().tolist() == [[0, 0, 1], [2, shift, 1]]
