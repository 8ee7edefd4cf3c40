"""Whitening of embeddings: principal components of unit variance.

Spark sums the covariance of all vectors; what remains is a symmetric matrix
as wide as one vector. Its leading eigenvectors come from contour integration
(FEAST): the spectrum is cut into intervals, and on each one a quadrature over
a circle in the complex plane turns solves with the shifted matrix into a
projection onto the eigenvectors inside, which a Rayleigh-Ritz step extracts.
The inertia of the matrix shifted to both ends says how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.tables import read_columns, small_batches
from bibliospark.llm.vectors import usable

#: A component x becomes the integer floor(SCALE x) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Eigenvalues that an interval may hold, and nodes of the half circle around it.
INTERVAL_VALUES = 12
NODES = 8
#: Variance below this part of the largest is rounding, not a component.
LEAST_VARIANCE = 1e-12


# ------------------------------------------------------------ eigenvectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues
    of the symmetric ``matrix``, by reflections."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror = a[i + 1:, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            a[i + 1:, i:] -= 2 * np.outer(mirror, mirror @ a[i + 1:, i:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def counts_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each of ``shifts``:
    by Sylvester's law, the positive pivots of the shifted matrix."""
    pivot = diagonal[0] - shifts
    positive = (pivot > 0).astype(int)
    for d, e in zip(diagonal[1:], beside):
        pivot = d - shifts - e * e / np.where(np.abs(pivot) < 1e-300, -1e-300, pivot)
        positive += pivot > 0
    return positive


def intervals(matrix: np.ndarray, k: int) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``k`` largest eigenvalues, with their numbers.
    They are cut in the widest gap until they hold few values or are as narrow
    as rounding."""
    lines = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(1).max()) * 1.01 + 1e-300  # no eigenvalue exceeds a row's sum
    out, waiting = [], [(-bound, bound, len(matrix), 0)]
    while waiting and sum(x[2] for x in out) < k:
        low, high, above_low, above_high = waiting.pop()
        if above_low - above_high <= INTERVAL_VALUES or high - low < 1e-12 * bound:
            out.append((low, high, above_low - above_high))
            continue
        grid = np.linspace(low, high, 65)
        above = np.concatenate([[above_low], counts_above(*lines, grid[1:-1]), [above_high]])
        inner = np.flatnonzero((above > above_high) & (above < above_low))
        if len(inner):
            values, first, sizes = np.unique(above[inner], return_index=True, return_counts=True)
            widest = int(np.argmax(sizes))
            cut = grid[inner[first[widest] + sizes[widest] // 2]]
            waiting += [(low, cut, above_low, values[widest]), (cut, high, values[widest], above_high)]
        else:  # all lie between two neighbours of the grid
            at = int(np.argmax(above == above_high))
            waiting.append((grid[max(at - 2, 0)], grid[min(at + 1, 64)], above_low, above_high))
    return out


def eigenvectors_inside(matrix: np.ndarray, low: float, high: float, held: int, seed: int = 1) -> np.ndarray:
    """The ``held`` eigenvectors of the eigenvalues between ``low`` and
    ``high``. The subspace grows where some stay hidden; raises if they never
    come out."""
    n, rng = len(matrix), np.random.default_rng(seed)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.pi * (1 + nodes) / 2
    solvers = [(w * radius * np.exp(1j * t) / 2, np.linalg.inv(
        (centre + radius * np.exp(1j * t)) * np.eye(n) - matrix)) for t, w in zip(angles, weights)]
    size = min(n, held + held // 2 + 3)
    space = rng.normal(size=(n, size))
    for step in range(60):
        projected = sum((w * (solve @ space)).real for w, solve in solvers)
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)  # Rayleigh-Ritz
        vectors = basis @ inner
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ vectors - vectors * values).max(0)
        if inside.sum() == held and error[inside].max() <= 1e-14 * (n + 10) * np.abs(matrix).max():
            return vectors[:, inside]
        if step % 10 == 9:
            size = min(n, 2 * size)
        space = np.concatenate([vectors, rng.normal(size=(n, size - vectors.shape[1]))], 1)
    raise ArithmeticError(f"{held} eigenvalues lie between {low} and {high}, but not all came out")


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of a covariance, falling, and their
    unit eigenvectors as columns. Those without variance are left out."""
    scale = float(np.trace(matrix))
    if not scale > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    found = np.concatenate([eigenvectors_inside(matrix, *x) for x in intervals(matrix, k)], 1)
    basis = np.linalg.qr(found)[0]  # neighbours from different intervals are made orthogonal
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    place = np.argsort(-values)[:k]
    place = place[values[place] > LEAST_VARIANCE * values.max()]
    return values[place] * scale, basis @ inner[:, place]


# ------------------------------------------------------------------ vectors


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer components of vectors, missing ones as of 0."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * matrix), -2.0**62, 2.0**62).astype(np.int64) + SHIFT


def _exact(x: np.ndarray, bits: int) -> np.ndarray:
    """``x``, as Python integers if some entry needs more than ``bits`` bits."""
    return x.astype(object) if len(x) and max(x.max(), -x.min()) >> bits else x


def _summed(rows: DataFrame, sums, width: int, kind: str) -> np.ndarray:
    """Elementwise sum over all rows of the arrays that ``sums(matrix)``
    makes of blocks of integer vectors. Tasks add up their own blocks; Spark
    adds the entries of all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in small_batches(batches, 4_096):
            total = total + sums(_integers(batch["vector"], width))
        if np.ndim(total):
            values = [Decimal(int(v)) for v in total] if kind.startswith("decimal") else total
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)),
                 pa.array(values, pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())], ["i", "value"])

    found = rows.select("vector").mapInArrow(run, f"i int, value {kind}").groupBy("i").agg(
        F.sum("value").alias("value")).orderBy("i").collect()
    return np.array([r["value"] for r in found])


def whiten(vectors: DataFrame, k: int = 32) -> DataFrame:
    """``vectors`` (vector array of numbers, other columns kept) with
    n, the number of vectors; deviation, the squared distance from their mean
    times n squared, exact, null beyond 64 bits; whitened, the values of up to
    ``k`` principal components scaled to unit variance; explained, the share of
    variance of each component; and identity_error, how far the covariance of
    all whitened values is from the identity at most.

    A component x counts as floor(64 x) + 1,000,000. Rows whose vector is null
    or has a null or non-finite component are left out; shorter vectors count
    as padded with zeros. There are fewer components than ``k`` where the
    vectors don't vary in as many directions. Columns named as the new ones
    are replaced.
    """
    new = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = vectors.where(usable(F.col("vector"))).drop(*new).withColumn(
        "vector", F.col("vector").cast("array<double>"))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = size["n"], max(1, size["width"] or 0)
    added = ("n bigint, deviation bigint, whitened array<double>, explained array<double>, "
             "identity_error double")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), added])
    if not n:
        return rows.selectExpr("*", *[f"cast(null as {x.split(' ', 1)[1]}) as {x.split(' ', 1)[0]}"
                                      for x in added.split(", ")])
    total = [int(s) for s in _summed(rows, lambda x: _exact(x, 48).sum(0), width, "decimal(38,0)")]
    whole = np.array([s // n for s in total])
    part = [s % n for s in total]  # what the integer means lack, times n
    mean = np.array([p / n for p in part])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole).astype(float) - mean

    covariance = _summed(rows, lambda x: (centred(x).T @ centred(x)).ravel(), width, "double").reshape(width, width) / n
    values, directions = leading_components((covariance + covariance.T) / 2, k)
    scaled = directions / np.sqrt(values)
    explained = (values / max(float(np.trace(covariance)), 1e-300)).tolist()

    def moments(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])

    error = 0.0
    if len(values):
        sums = _summed(rows, moments, width, "double") / n
        off, square = sums[:len(values)], sums[len(values):].reshape(len(values), -1)
        error = float(np.abs(square - np.outer(off, off) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4_096):
            x = _integers(batch["vector"], width)
            white = centred(x) @ scaled
            x = _exact(x - whole, 27)
            squares, low, high = (x * x).sum(1), x @ np.array([p % 2**31 for p in part]), x @ np.array([p >> 31 for p in part])
            rest = sum(p * p for p in part)  # sum of (n x - p)^2, in Python integers
            deviation = [n * n * int(a) - 2 * n * (int(b) + (int(c) << 31)) + rest
                         for a, b, c in zip(squares, low, high)]
            columns = [pa.array([n] * len(x), pa.int64()), pa.array([d if d < 2**63 else None for d in deviation], pa.int64()),
                       _lists(white), _lists(np.tile(explained, (len(x), 1))), pa.array([error] * len(x))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new])

    return rows.mapInArrow(run, schema)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel().astype(float)))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's first 32 whitened components, one row each."""
    rows = read_columns(spark, root, "embeddings", "vec_id bigint, embedding array<float>")
    return (whiten(rows.withColumnRenamed("embedding", "vector"))
            .select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
                    F.col("one.whitened").alias("whitened"), F.col("one.explained").alias("explained"),
                    "identity_error"))
