"""Whiten embeddings: centre them and scale their main directions to unit variance.

Spark sums up the vectors and their covariance; what reaches the driver depends on the dimension alone.  The
eigenvectors of the covariance come from contour integration (FEAST):

* inertia counts tell how many eigenvalues lie above any value, so the wanted ones are cut into intervals;
* for each interval, solves with complex shifts around it, summed by quadrature, project a few random vectors onto
  its eigenvectors, and a Rayleigh-Ritz step reads these off.  That repeats until they solve the equation;
* the inertia counts must agree with what was found, so no component can be missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package, work_path

#: Entries are rounded down to this fraction and shifted, so that sums of them are whole numbers and exact.
STEPS, SHIFT = 64, 1_000_000

_EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, value: float, block: int = 32) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``, from the signs of its block pivots.

    The inertia of a matrix is that of a leading block plus that of what elimination leaves of the rest.  Directions
    of the block that are too weak for a pivot are put off.
    """
    a, positive = matrix - value * np.eye(len(matrix)), 0
    while len(a) > block:
        values, turn = np.linalg.eigh(a[:block, :block])
        strong = np.abs(values) > 1e-3 * np.abs(a).max()
        if not strong.any():
            block *= 2
            continue
        positive += int((values[strong] > 0).sum())
        side, weak = a[block:, :block] @ turn, values[~strong]
        rest = a[block:, block:] - side[:, strong] / values[strong] @ side[:, strong].T
        a = np.block([[np.diag(weak), side[:, ~strong].T], [side[:, ~strong], rest]])
    return positive + int((np.linalg.eigvalsh(a) > 0).sum())


def _cut(matrix: np.ndarray, low: float, high: float, fits: Callable[[int], bool], more: Callable[[int], bool]) -> tuple[float, int]:
    """A value between ``low`` and ``high`` whose count above it ``fits``, found by halving; ``low`` if there is none.

    ``more`` tells whether a count asks for a higher value.
    """
    floor = low
    while high - low > 1e-9 * abs(high):
        middle = (low + high) / 2
        margin = (high - low) / 100
        n = count_above(matrix, middle)
        if fits(n) and n == count_above(matrix, middle - margin) == count_above(matrix, middle + margin):
            return middle, n
        low, high = (middle, high) if more(n) else (low, middle)
    return floor, count_above(matrix, floor)


def _inside(matrix: np.ndarray, low: float, high: float, n: int, rng: np.random.Generator) -> np.ndarray:
    """The ``n`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    nodes, weights = np.polynomial.legendre.leggauss(8)
    radius, centre = (high - low) / 2, (high + low) / 2
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    solvers = [np.linalg.inv((centre + radius * t) * np.eye(len(matrix)) - matrix) for t in turns]
    around = sum(w * (t * s).real for w, t, s in zip(weights, turns, solvers)) * radius / 2
    d, exact = len(matrix), 4 * len(matrix) * _EPS * np.abs(matrix).sum(axis=1).max()
    basis, last = rng.standard_normal((d, min(d, 2 * n + 4))), np.inf
    while True:
        basis, _ = np.linalg.qr(around @ basis if basis.shape[1] < d else basis)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ small
        if len(values) == d:  # the whole space, which leaves nothing to project
            return basis[:, values <= high][:, -n:]
        found = basis[:, (values > low) & (values <= high)]
        error = np.abs(matrix @ found - found * values[(values > low) & (values <= high)]).max() if found.shape[1] == n else np.inf
        if max(error, last) <= exact:
            return found
        if not error < max(last / 100, exact):  # neighbours outside fade too slowly: make room for them
            basis = np.concatenate([basis, rng.standard_normal((d, min(d - basis.shape[1], n + 4)))], axis=1)
        last = error


def main_components(matrix: np.ndarray, count: int, per_interval: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Values that rounding can't tell from zero are left out.  The largest entry of each vector is positive.
    """
    rng = np.random.default_rng(17)
    high = np.abs(matrix).sum(axis=1).max(initial=0) * (1 + 1e-6)
    if high == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, above = len(matrix) * _EPS * high, 0
    total = count_above(matrix, low)
    if total > count:
        low, total = _cut(matrix, low, high, lambda n: count <= n <= count + per_interval, lambda n: n > count)
    vectors = []
    while above < total:
        bottom, n = low, total
        if total - above > per_interval:
            bottom, n = _cut(matrix, low, high, lambda n: above < n <= above + per_interval, lambda n: n > above)
        vectors.append(_inside(matrix, bottom, high, n - above, rng))
        high, above = bottom, n
    # One more Rayleigh-Ritz step over all intervals makes the vectors orthogonal to each other.
    basis, _ = np.linalg.qr(np.concatenate(vectors, axis=1)) if vectors else (np.zeros((len(matrix), 0)), None)
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ small)[:, ::-1][:, :count]
    return values[::-1][:count], vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])] < 0, -1, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``n`` vectors with ``sums``, components with their variance and share of it all.

    ``identity_error`` is how far the covariance of the whitened vectors is from the identity, at most.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return x * self.n - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.components / np.sqrt(self.variance)


def _steps(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)


def whole_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is complete and finite, with ``x``, the vector in whole steps.

    If lengths differ, those of the commonest length stay (of equally common ones, the greatest).
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    sound = vectors.where(F.col(column).isNotNull() & finite & (F.size(column) > 0))
    length = sound.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return sound.where(F.size(column) == (length["d"] if length else 0)).withColumn("x", _steps(column))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy().reshape(len(x), -1)


def _products(distinct: DataFrame, rows: Callable[[np.ndarray], np.ndarray], d: int) -> np.ndarray:
    """The sum of ``row * row'`` over the table, for ``d`` numbers that ``rows`` makes of each vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = rows(_matrix(batch.slice(at, 4096)))
                total += part.T @ part
        i, j = np.triu_indices(d)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    total = np.zeros((d, d))
    for r in distinct.mapInArrow(add, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        total[r["i"], r["j"]] = total[r["j"], r["i"]] = r["v"]
    return total


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Fit the transformation on every distinct vector once; None if there is no usable vector.

    See :func:`whole_vectors` for the vectors that count.  Copies of a vector don't shift the result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = work_path(spark, "distinct-vectors")
    whole_vectors(vectors, column).select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    sums = distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    if not sums:
        return None
    n, s, d = sums[0]["n"], np.array([r["s"] for r in sums]), len(sums)
    covariance = _products(distinct, lambda x: (x * n - s) / n, d) / n
    variance, basis = main_components(covariance, components)
    fitted = Whitening(n, s, basis, variance, variance / (np.trace(covariance) or 1.0))
    if not len(variance):
        return fitted
    error = np.abs(_products(distinct, fitted.whiten, len(variance)) / n - np.eye(len(variance))).max()
    return Whitening(n, s, basis, variance, fitted.explained, float(error))


def whiten_vectors(vectors: DataFrame, fitted: Whitening | None, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``<id>, deviation, whitened`` for every row with a complete and finite vector, repeated rows included.

    ``whitened`` holds one number for each fitted component, of which there are fewer than asked for if the vectors
    vary in fewer directions.  ``deviation`` is the squared distance from the mean in whole numbers, for vectors
    times ``n``; an error is raised if it passes 64 bits.
    """
    ship_package(vectors.sparkSession)
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, deviation long, whitened array<double>"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = _matrix(part) if len(part) else np.zeros((0, len(fitted.sums)), np.int64)
                away = fitted.centred(x)
                if np.square(away.astype(float)).sum(axis=1).max(initial=0) >= 2**63:
                    raise OverflowError("a deviation passes 64 bits")
                white = fitted.whiten(x)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.square(away).sum(axis=1)), lists], [id_column, "deviation", "whitened"])

    return whole_vectors(vectors, column).select(id_column, "x").mapInArrow(apply, schema)
