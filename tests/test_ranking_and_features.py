"""Distributed order statistics, grouped z-scores and histograms against
brute-force NumPy/pandas versions on invented rows with ties and nulls."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bibliospark.operators import ranking

from bibliospark.operators.features import zscore_by_group
from bibliospark.operators.ranking import cumulative_positions, explode_positions, value_histogram
from bibliospark.plans.features import density_histogram, equal_width_histogram


def test_positions_with_ties_and_buckets(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.integers(0, 40, 300), np.zeros(200, dtype=int)])  # a hot value
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(rng.integers(0, 3, len(vals)), vals)],
                               "g long, v double")
    pos = cumulative_positions(value_histogram(df, "v", ["g"]), "v", ["g"], buckets=4).toPandas()
    pdf = df.toPandas()
    for (g, v), row in pos.set_index(["g", "v"]).iterrows():
        grp = pdf[pdf.g == g].v
        assert row["start"] == 1 + (grp < v).sum()
        assert row["end"] == (grp <= v).sum()
        assert row["total"] == len(grp)
    expanded = explode_positions(pos_df := cumulative_positions(value_histogram(df, "v"), "v"),
                                 chunk=7).toPandas()
    assert sorted(expanded.i) == list(range(1, len(vals) + 1))
    assert np.allclose(expanded.sort_values("i").v.to_numpy(), np.sort(vals))
    assert pos_df.count() == len(np.unique(vals))


def test_zscore_rules(spark):
    rows = [(1, 2018, 1.0), (2, 2018, 3.0), (3, 2018, None), (4, 2019, 5.0), (5, 2020, 2.0),
            (6, 2020, 2.0), (7, 2020, None), (8, None, 4.0), (9, None, None)]
    df = spark.createDataFrame(rows, "id long, y int, x double")
    got = {r.id: r.z for r in zscore_by_group(df, "x", "y", "z").collect()}
    s = np.std([1.0, 3.0], ddof=1)
    assert np.isclose(got[1], (1 - 2) / s) and np.isclose(got[2], (3 - 2) / s)
    assert got[3] is None                      # null x, group sd > 0
    assert got[4] == 0.0                       # single-row group
    assert got[5] == 0.0 and got[7] == 0.0     # sd 0, null x included
    assert got[8] == 0.0 and got[9] == 0.0     # null group


def test_equal_width_histogram(spark):
    vals = [0.0, 1.0, 1.0, 2.5, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    h = equal_width_histogram(df, "v", 4).orderBy("bin").toPandas()
    assert list(h.n) == [3, 1, 0, 1] and h.lower.iloc[0] == 0.0 and h.upper.iloc[-1] == 10.0
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    hs = equal_width_histogram(same, "v", 3).orderBy("bin").toPandas()
    assert list(hs.n) == [2, 0, 0]


def test_density_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.gamma(2.0, 1.0, 400), 2)
    long = spark.createDataFrame([("f", float(v)) for v in x], "feature string, value double")
    out = density_histogram(long).toPandas()
    bins = out[out.kind == "bin"].sort_values("idx")
    q1, q3 = np.percentile(x, [25, 75])
    n = len(x)
    b = max(int(np.ceil(np.log2(n))) + 1, int(np.ceil((x.max() - x.min()) / (2 * (q3 - q1) * n ** (-1 / 3)))))
    assert len(bins) == b
    counts, edges = np.histogram(x, bins=b, range=(x.min(), x.max()))
    w = edges[1] - edges[0]
    assert np.allclose(bins.y.to_numpy(), counts / (n * w))
    pdf = out[out.kind == "pdf"].sort_values("idx")
    grid = np.linspace(x.min(), x.max(), 100)
    mu, sd = x.mean(), x.std(ddof=1)
    assert np.allclose(pdf.x.to_numpy(), grid)
    assert np.allclose(pdf.y.to_numpy(), np.exp(-0.5 * ((grid - mu) / sd) ** 2) / (sd * np.sqrt(2 * np.pi)))


@pytest.mark.parametrize("buckets", [3, 65_536])
def test_values_at_ranks_by_rank_buckets(spark, monkeypatch, buckets):
    """Every rank of every group finds its value, with frequent values
    spanning several rank buckets; out-of-range ranks find none."""
    monkeypatch.setattr(ranking, "RANK_BUCKETS", buckets)
    vals = {"a": [5, 5, 5, 5, 5, 5, 1, 2, 9, 9], "b": [7, 3, 3]}
    df = spark.createDataFrame([(g, v) for g, vs in vals.items() for v in vs], "g string, v long")
    pos = ranking.cumulative_positions(ranking.value_histogram(df, "v", ["g"]), "v", ["g"], buckets=1)
    targets = spark.createDataFrame(
        [(g, r) for g, vs in vals.items() for r in range(0, len(vs) + 2)], "g string, r long")
    got = {(x.g, x.r): x.v_at_r for x in ranking.values_at_ranks(pos, targets, "v", "r", ["g"]).collect()}
    for g, vs in vals.items():
        s = sorted(vs)
        for r in range(0, len(vs) + 2):
            assert got[(g, r)] == (s[r - 1] if 1 <= r <= len(vs) else None)
    flat = ranking.cumulative_positions(ranking.value_histogram(df, "v"), "v", buckets=1)
    one = spark.createDataFrame([(r,) for r in range(1, 14)], "r long")
    got = {x.r: x.v_at_r for x in ranking.values_at_ranks(flat, one, "v", "r").collect()}
    assert got == {r: sorted(vals["a"] + vals["b"])[r - 1] for r in range(1, 14)}


def test_column_medians(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 2.0), (2.0, 5.0), (10.0, 1.0), (None, 7.0), (4.0, 7.0)],
                               "a double, b double")
    row = ranking.column_medians(df, ["a", "b"]).first()
    assert row["_md_a"] == np.median([1, 3, 2, 10, 4]) and row["_md_b"] == np.median([2, 5, 1, 7, 7])
