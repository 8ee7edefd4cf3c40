"""Exact group sizes and the silhouette from cells, against plain NumPy runs
on points made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from bibliospark.operators.silhouette import labelled_cells, silhouette, silhouettes


def moved_one_by_one(rows, targets):
    """The rule, point by point."""
    counts = np.bincount([c for _, c, _ in rows], minlength=len(targets))
    final = {i: c for i, c, _ in rows}
    for j, target in enumerate(targets):
        leaving = sorted((r for r in rows if r[1] == j), key=lambda r: (-r[2][j], r[0]))[:max(counts[j] - target, 0)]
        for i, _, distances in leaving:
            final[i] = min((d, n) for n, d in enumerate(distances) if counts[n] < targets[n])[1]
            counts[j] -= 1
            counts[final[i]] += 1
    return final


def exact_silhouette(x, label):
    distance = np.sqrt(((x[:, None] - x) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = label == label[i]
        a = distance[i, own].sum() / max(own.sum() - 1, 1)
        b = min(distance[i, label == other].mean() for other in set(label) - {label[i]})
        out.append((b - a) / max(a, b) if own.sum() > 1 and max(a, b) else 0.0)
    return np.mean(out)


@pytest.mark.parametrize("seed", range(4))
def test_silhouette_of_many_distinct_points(spark, seed):
    """Clouds that overlap, touch or lie apart, one far outlier, heavy tails."""
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (1_500, 2)), rng.normal(seed, 0.6, (700, 2)), rng.standard_cauchy((50, 2)), [[60, -80]]])
    label = (x[:, 0] > 0.4 * seed).astype(int) + (seed == 3) * (x[:, 1] > 1)
    rows = [(float(a), float(b), int(c)) for (a, b), c in zip(x, label)] + [(None, 1.0, 0)]
    found = silhouette(spark.createDataFrame(rows, "a double, b double, label int"), ["a", "b"]).first()
    assert found["n"] == len(x)
    assert abs(found["silhouette"] - exact_silhouette(x, label)) < 0.02


def test_silhouette_without_points_or_with_one_label(spark):
    rows = spark.createDataFrame([(1.0, 0), (2.0, 0)], "a double, label int")
    assert silhouette(rows, ["a"]).first()["silhouette"] == 0
    assert tuple(silhouette(rows.where("a > 5"), ["a"]).first()) == (None, 0)


def test_only_silhouettes_that_still_move_get_finer_cells(spark):
    rng = np.random.default_rng(1)
    far = spark.createDataFrame([(float(i % 2), i % 2) for i in range(20)], "a double, label int")
    x = np.append(rng.normal(0, 1, 400), 60.0)
    mixed = spark.createDataFrame([(float(v), int(v > 0)) for v in x], "a double, label int")
    grids = [labelled_cells(points, ["a"], "label") for points in (far, mixed)]
    asked = []

    def cells(parts, done):
        asked.append(done)
        found = [grid(parts, done).withColumn("model", F.lit(m).cast("long")) for m, grid in enumerate(grids) if m not in done]
        return found[0].unionByName(found[-1]) if len(found) > 1 else found[0]

    found = silhouettes(cells)
    assert len(asked) > 1 and asked[0] == set() and all(done == {0} for done in asked[1:])
    assert found[0] == (1.0, 20)
    assert abs(found[1][0] - exact_silhouette(x[:, None], (x > 0).astype(int))) < 0.02
