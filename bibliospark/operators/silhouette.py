"""Mean Euclidean silhouette of any number of points.

Points of a label are gathered into cells of a grid; a cell counts as its mean,
its weight and its spread. Comparing cells instead of points costs the same
whatever the number of points. The value of every grid is compared with that
of the grid with cells twice as wide, and cells are halved until the two
agree, so the error falls below the tolerance: it shrinks with the square of
the width.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibliospark.operators.annealing import distance_sums

# tasks get this module's functions by value, as executors need not have it
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 0.005
FIRST_PARTS = 64
#: Cells that are compared with all others at once; so few stay in a processor's cache.
ROWS = 64
CELLS = "model long, label int, cell array<int>, w double, sums array<double>, square double"


def cell_silhouette(label: np.ndarray, w: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> float:
    """Silhouette of cells with weights ``w``, means and mean squared distances
    ``spread`` from them. 0 for the only point of a label, and where there is
    no other label. Exact where every cell holds equal points."""
    names, at = np.unique(label, return_inverse=True)
    sizes = np.bincount(at, w)
    member = np.eye(len(names))[at] * w[:, None]
    total = 0.0
    for start in range(0, len(w), ROWS):
        part = slice(start, start + ROWS)
        square = distance_sums(mean[part], mean) + (spread[part, None] + spread) / 2
        to_label = np.sqrt(square, out=square) @ member
        own = at[part]
        rows = np.arange(len(own))
        a = to_label[rows, own] / np.maximum(sizes[own] - 1, 1)
        others = to_label / sizes
        others[rows, own] = np.inf
        b = others.min(1)
        top = np.maximum(a, b)
        with np.errstate(invalid="ignore", divide="ignore"):
            s = np.where((sizes[own] > 1) & np.isfinite(b) & (top > 0), (b - a) / top, 0.0)
        total += float(s @ w[part])
    return total / float(w.sum())


def _from_cells(cells: pd.DataFrame) -> float:
    w, sums = cells["w"].to_numpy(float), np.stack(cells["sums"].tolist())
    mean = sums / w[:, None]
    spread = np.maximum(cells["square"].to_numpy(float) / w - (mean * mean).sum(1), 0)
    # what is left of equal points after rounding is no spread
    spread[spread < 1e-12 * (1 + (mean * mean).sum(1))] = 0
    return cell_silhouette(cells["label"].to_numpy(), w, mean, spread)


def silhouettes(cells: Callable[[int, set[int]], DataFrame], tolerance: float = TOLERANCE) -> dict[int, tuple[float, float]]:
    """model -> (silhouette, points). ``cells(parts, done)`` returns the cells
    (``CELLS``) of a grid with ``parts`` parts in every dimension, for every
    model but those ``done``, whose value already stands still."""
    def both(rows: pd.DataFrame) -> pd.DataFrame:
        wide = rows.assign(cell=[tuple(np.asarray(c) // 2) for c in rows["cell"]])
        wide = wide.groupby(["label", "cell"], as_index=False).agg({"w": "sum", "sums": "sum", "square": "sum"})
        return pd.DataFrame({"model": rows["model"].iloc[:1], "fine": _from_cells(rows),
                             "coarse": _from_cells(wide), "n": rows["w"].sum()})

    parts, out = FIRST_PARTS, {}
    while True:
        found = cells(parts, set(out)).groupBy("model").applyInPandas(
            both, "model long, fine double, coarse double, n double").collect()
        out |= {r["model"]: (r["fine"], r["n"]) for r in found if abs(r["fine"] - r["coarse"]) <= tolerance}
        if all(r["model"] in out for r in found):
            return out
        parts *= 2


def labelled_cells(points: DataFrame, cols: list[str], label: str) -> Callable[[int, set[int]], DataFrame]:
    """Grids over one set of labelled points, its cells summed by Spark."""
    ends = points.agg(*[f(c).cast("double").alias(f"{f.__name__}_{c}") for c in cols for f in (F.min, F.max)]).first()

    def cells(parts: int, done: set[int]) -> DataFrame:
        at = []
        for c in cols:
            low, high = ends[f"min_{c}"], ends[f"max_{c}"]
            part = F.floor((F.col(c) - low) / (high - low) * parts) if high and high > low else F.lit(0)
            at.append(F.least(part, F.lit(parts - 1)).cast("int"))
        square = sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0))
        return points.groupBy(F.col(label).cast("int").alias("label"), F.array(*at).alias("cell")).agg(
            F.count(F.lit(1)).cast("double").alias("w"), F.array(*[F.sum(F.col(c).cast("double")) for c in cols]).alias("sums"),
            F.sum(square).alias("square")).withColumn("model", F.lit(0).cast("long"))

    return cells


def silhouette(points: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    """(silhouette, n) of ``points``, as one row: the mean Euclidean
    silhouette within ``TOLERANCE`` of its exact value. Rows with a null in
    ``cols`` don't count; without any row, the silhouette is null."""
    rows = points.na.drop(subset=[*cols, label])
    value, n = silhouettes(labelled_cells(rows, cols, label)).get(0, (None, 0))
    return points.sparkSession.createDataFrame([(value, int(n))], "silhouette double, n bigint")
