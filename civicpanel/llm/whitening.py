"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

Components x become whole numbers, the floor of ``SCALE`` times each entry, and
every distinct vector is fitted once. Spark sums up the vectors and their
products, centred on whole numbers close to the means; such sums are exact, so
results don't depend on how rows are split. Only the covariance matrix, whose
size depends on the vectors' length alone, reaches the driver.

Its leading eigenvectors come from the FEAST method. An integral along a circle
around an interval of eigenvalues, taken by quadrature, turns random vectors
into combinations of the eigenvectors that belong to this interval; each point
of the quadrature is one solve with the covariance shifted by a complex number.
The Rayleigh-Ritz step extracts the eigenvectors, and both steps repeat until
the residuals vanish. The signs in a factorisation of the covariance shifted by
a real number (its inertia) tell how many eigenvalues lie above that number.
They place the interval's lower end in a wide gap, and at the end they show
that no eigenvalue was missed.

Vectors that are null or empty or hold a null or non-finite entry are left
out. So are vectors of another length than most (ties: the longer). Components without
variance don't appear; a table without variance gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.session import materialize

SCALE = 256
QUADRATURE_POINTS = 16
MOST_ROUNDS = 2000
NO_VARIANCE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    above, pivot = 0, 1.0
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    for entry, beside in zip(diagonal - shift, [0.0, *side]):
        pivot = entry - beside * beside / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """(low, high, eigenvalues between): the ``wanted`` largest eigenvalues and those up to the next wide gap."""
    diagonal, side = tridiagonal(matrix)
    high = 1.01 * np.abs(matrix).sum(axis=1).max()  # no eigenvalue exceeds a row's sum

    def eigenvalue(number: int) -> float:
        low, top = -high, high
        while top - low > 1e-6 * high:
            middle = (low + top) / 2
            low, top = (middle, top) if count_above(diagonal, side, middle) >= number else (low, middle)
        return (low + top) / 2

    near = np.array([eigenvalue(i) for i in range(wanted, min(len(matrix), 3 * wanted + 4) + 1)])
    gaps = near[:-1] - near[1:]
    if not len(gaps) or gaps.max() < 1e-3 * high:
        return -high, high, len(matrix)
    cut = (near[gaps.argmax()] + near[gaps.argmax() + 1]) / 2
    return cut, high, count_above(diagonal, side, cut)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, len(matrix))
    low, high, inside = leading_interval(matrix, wanted)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))  # the upper half of the circle; the lower one mirrors it
    exact = max(len(matrix), 16) * np.finfo(float).eps * high
    basis = np.random.default_rng(0).standard_normal((len(matrix), min(len(matrix), inside + inside // 2 + 4)))
    for _ in range(MOST_ROUNDS):
        if basis.shape[1] < len(matrix):
            basis = sum(weight / 2 * (radius * turn * np.linalg.solve((middle + radius * turn) * np.eye(len(matrix)) - matrix, basis)).real
                        for turn, weight in zip(turns, weights))
        basis = np.linalg.qr(basis)[0]
        values, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixing
        found = np.flatnonzero((values > low) & (values < high))
        left_over = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
        if len(found) == inside and left_over <= exact:
            break
    else:
        raise ArithmeticError(f"found {len(found)} of {inside} eigenvalues above {low}")
    order = found[::-1][:wanted]
    return values[order], basis[:, order]


@dataclass(frozen=True)
class Moments:
    """Number, sums and covariance (divisor n) of the vectors of a table."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame, about: np.ndarray) -> Moments:
    """Moments of the column ``x``, computed from its differences to ``about``."""
    size = len(about)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy().reshape(-1, size) - about
            rows = np.column_stack([np.ones(len(rows)), rows])
            cells += rows.T @ rows
        yield pa.record_batch([pa.array(np.arange(cells.size)), pa.array(cells.ravel())], ["cell", "value"])

    sums = vectors.select("x").mapInArrow(add_up, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = np.zeros((size + 1) ** 2)
    for cell, value in sums.collect():  # one row per pair of components
        cells[cell] = value
    cells = cells.reshape(size + 1, size + 1)
    n = int(cells[0, 0])
    shift = cells[0, 1:] / max(n, 1)
    return Moments(n, cells[0, 1:] + n * about, cells[1:, 1:] / max(n, 1) - np.outer(shift, shift))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the usable vectors, x as whole numbers."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    entries = F.transform("embedding", lambda c: c.cast("double"))
    return vectors.select("vec_id", entries.alias("entries")).where(F.size("entries") > 0).where(~F.exists("entries", bad)) \
        .select("vec_id", F.transform("entries", lambda c: F.floor(c * SCALE)).alias("x"))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of squares of n * x - sums for each row of x; None where one exceeds 64 bits."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if most**2 * len(sums) < 2**63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``vectors`` needs vec_id and embedding; further columns are ignored.
    Columns: vec_id, component; n, the number of distinct vectors fitted;
    deviation, the squared distance of n * x to the fitted vectors' sum (null
    beyond 64 bits); whitened, the value of the component; explained, its
    share of the whole variance; identity_error, the greatest difference
    between the whitened fitted vectors' covariance and the identity matrix.
    """
    spark, schema = vectors.sparkSession, ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                           "explained double, identity_error double")
    whole = whole_vectors(vectors)
    lengths = whole.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("rows")) \
        .agg(F.max(F.struct("rows", "size"))["size"]).first()
    if lengths[0] is None:
        return spark.createDataFrame([], schema)
    whole = whole.where(F.size("x") == lengths[0])
    fitted = materialize(whole.select("x").distinct(), "fitted-vectors")
    rough = moments(fitted, np.zeros(lengths[0]))
    fit = moments(fitted, np.round(rough.sums / rough.n))
    variance = np.trace(fit.covariance)
    if variance == 0:
        return spark.createDataFrame([], schema)
    values, axes = leading_eigenpairs(fit.covariance, components)
    used = values > NO_VARIANCE * variance
    values, axes = values[used], axes[:, used]
    n, sums, scaled = fit.n, np.array([int(s) for s in fit.sums]), axes / np.sqrt(values)

    def project(x: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = x.flatten().to_numpy().reshape(-1, len(sums))
        return rows, (rows - sums / n) @ scaled

    def project_fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(list(project(batch.column("x"))[1]), pa.list_(pa.float64()))], ["x"])

    spread = moments(fitted.mapInArrow(project_fitted, "x array<double>"), np.zeros(len(values))).covariance
    error, shares = float(np.abs(spread - np.eye(len(values))).max()), values / variance

    def project_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, whitened = project(batch.column("x"))
            row, component = np.indices(whitened.shape).reshape(2, -1)
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(row)), pa.array(component.astype(np.int32) + 1), pa.array(np.full(len(row), n)),
                pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(row)), pa.array(whitened.ravel()),
                pa.array(shares[component]), pa.array(np.full(len(row), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInArrow(project_all, schema)
