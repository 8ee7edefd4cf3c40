"""Lookup fills on text, constant features and the cohort report, on rows
made up for the tests."""

import numpy as np
import pandas as pd
import pytest

from bibliospark.operators.joins import fill_from_lookup
from bibliospark.operators.evaluate import calinski_harabasz, davies_bouldin
from bibliospark.plans.cross_validation import two_cluster_indices
from bibliospark.plans.cohorts import quartiles
from bibliospark.plans.results import rank_by_four_star


def test_text_that_is_no_number_survives_a_fill(spark):
    rows = spark.createDataFrame([("a", "n/a"), ("b", None), ("c", None)], "issn string, sjr string")
    lookup = spark.createDataFrame([("a", 1.5), ("b", 0.25)], "issn string, sjr double")
    got = {r["issn"]: r["sjr"] for r in fill_from_lookup(rows, lookup, "issn", "sjr").collect()}
    assert got == {"a": "n/a", "b": "0.25", "c": None}


def test_quartiles_equal_pandas(spark):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({"g": ["a"] * 11 + ["b"] * 6 + ["c"], "x": rng.integers(0, 9, 18).astype(float)})
    frame.loc[3, "x"] = None
    got = quartiles(spark.createDataFrame(frame).replace(float("nan"), None), "x", ["g"]).toPandas().set_index("g")
    want = frame.groupby("g").x.quantile([0.25, 0.5, 0.75]).unstack()
    assert np.allclose(got.loc[want.index].to_numpy(), want.to_numpy())


def test_institutions_without_four_star_counts_come_last(spark):
    rows = spark.createDataFrame(
        [(3, "c", 2.0), (1, "a", None), (2, "b", 2.0), (4, "d", 5.0)],
        "ukprn bigint, institution string, s4_outputs double").selectExpr(
        "*", *[f"0D AS {s}_outputs" for s in ("s3", "s2", "s1", "unclassified")])
    assert [(r["position"], r["ukprn"]) for r in rank_by_four_star(rows).collect()] == [
        (1, 4), (2, 2), (3, 3), (4, 1)]


def test_indices_per_fold_equal_those_of_all_points(spark):
    rng = np.random.default_rng(6)
    made = [(1, float(x), float(y), 1.0, int(i % 3 == 0)) for i, (x, y) in enumerate(rng.normal(size=(40, 2)))]
    points = spark.createDataFrame(made, "fold bigint, x double, y double, w double, label int")
    x, label = np.array([r[1:3] for r in made]), np.array([r[4] for r in made])
    sizes = np.bincount(label).astype(float)
    means = np.stack([x[label == j].mean(0) for j in range(2)])
    square = ((x - means[label]) ** 2).sum(1)
    got = two_cluster_indices(sizes[None], means[None], np.bincount(label, np.sqrt(square))[None],
                              np.bincount(label, square)[None]).iloc[0]
    assert got["davies_bouldin"] == pytest.approx(davies_bouldin(points, ["x", "y"]).first()[0])
    assert got["calinski_harabasz"] == pytest.approx(calinski_harabasz(points, ["x", "y"]).first()[0])
