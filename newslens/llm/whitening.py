"""Whitening of embedding vectors held in fixed point.

Spark sums the vectors, then the products of the centred vectors; only these sums, whose
size depends on the dimension alone, reach the driver. There the eigenvectors are found in
single precision and then corrected by the iteration of Ogita and Aishima, which consists
of matrix products in double precision and converges quadratically. Directions whose
eigenvalues are too close together for it to tell apart are first separated by solving
the small problem that they span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Corrections at most; a few are enough unless eigenvalues are nested in clusters of clusters.
_ROUNDS = 30


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number and the sum of a task's vectors of each length."""
    found: dict[int, list] = {}
    for batch in batches:
        sizes = np.diff(np.asarray(batch["vector"].offsets))
        for size in np.unique(sizes).tolist():
            own = _matrix(batch["vector"].filter(pa.array(sizes == size)), size)
            held = found.setdefault(size, [0, np.zeros(size, dtype=np.int64)])
            held[0] += len(own)
            held[1] += own.sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found.values()], pa.int64()),
                                      pa.array([sums for _, sums in found.values()], pa.list_(pa.int64()))], names=["n", "sums"])


def _multiply(n: int, sums: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The summed products of a task's centred vectors, one row for each row of the matrix."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            centred = (n * _matrix(batch["vector"], len(sums)) - sums) / n
            total += centred.T @ centred
        row, column = np.triu_indices(len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(total[row, column])],
                                         names=["row", "column", "value"])

    return multiply


def _separate(matrix: np.ndarray, found: np.ndarray, values: np.ndarray, gap: float, rounding: float) -> None:
    """Turn the columns of ``found`` whose ``values`` a chain of differences up to ``gap`` joins
    into eigenvectors of the part of ``matrix`` that they span."""
    order = np.argsort(values)
    for part in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        basis = np.linalg.qr(found[:, part])[0]
        # less the common value, single precision resolves the small differences
        inner = basis.T @ matrix @ basis - values[part].mean() * np.eye(len(part))
        if (spread := np.abs(inner).max()) > rounding:
            found[:, part] = basis @ np.linalg.eigh((inner / spread).astype(np.float32))[1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its eigenvectors as columns, in double precision."""
    size, scale = len(matrix), np.abs(matrix).max(initial=0.0) or 1.0
    matrix = matrix / scale
    rough, found = np.linalg.eigh(matrix.astype(np.float32))
    found, unit = found.astype(float), np.eye(size)
    rounding = size * np.finfo(float).eps * float(np.abs(rough).max(initial=0.0))
    for _ in range(_ROUNDS):
        off, product = unit - found.T @ found, found.T @ matrix @ found
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(off))
        apart = values[None, :] - values[:, None]
        # what two directions still have of each other; below rounding they are apart
        mixed = product + (values[None, :] + values[:, None]) / 2 * off
        mixed[np.eye(size, dtype=bool) | (np.abs(mixed) <= rounding)] = 0
        hard = np.abs(mixed) > np.abs(apart) / 8
        if hard.any():
            _separate(matrix, found, values, np.abs(apart)[hard].max(), rounding)
            continue
        step = off / 2 + mixed / np.where(mixed == 0, 1, apart)
        found = found + found @ step
        if np.abs(step).max(initial=0.0) < 1e-9:
            # the error falls to its square, below double precision
            break
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, found[:, order]


class Whitening(NamedTuple):
    """A fitted transformation: ``components`` are unit columns, by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def fit_whitening(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """Fit on all rows whose ``vector`` (whole numbers, none null) has the most common length.

    Directions without variance have no component, so there may be fewer than asked for.
    """
    values = vectors.select(F.col(vector).alias("vector")).filter("vector is not null")
    sums = (values.mapInArrow(_sum_up, "n bigint, sums array<bigint>")
            .select(F.size("sums").alias("size"), "n", F.posexplode_outer("sums").alias("at", "sum"))
            .groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).toPandas())
    if sums.empty:
        return Whitening(0, np.zeros(0, dtype=np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, size = max(zip(sums["n"].tolist(), sums["size"].tolist()))
    total = sums[sums["size"] == size].sort_values("at")["sum"].fillna(0).to_numpy(dtype=np.int64)[:size]
    products = (values.filter(F.size("vector") == size).mapInArrow(_multiply(n, total), "row int, column int, value double")
                .groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas())
    covariance = np.zeros((size, size))
    covariance[products["row"], products["column"]] = products["value"] / n
    covariance += np.triu(covariance, 1).T
    variances, directions = eigenvectors(covariance)
    some = int((variances > max(size, 1) * np.finfo(float).eps * max(variances, default=0.0)).sum())
    kept = min(components, some)
    return Whitening(n, total, directions[:, :kept], variances[:kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, the coordinates along the components at unit variance, and
    ``deviation``, the exact squared distance from the mean times the squared number of fitted rows.

    Vectors that are null or of another length get nulls, as do deviations beyond 64 bits.
    """
    n, sums, size = fitted.n, fitted.sums, len(fitted.sums)
    scaled = fitted.components / np.sqrt(fitted.variances)

    @F.arrow_udf("deviation bigint, whitened array<double>")
    def transform(column: pa.Array) -> pa.Array:
        fits = np.asarray(column.is_valid()) & (np.diff(np.asarray(column.offsets)) == size)
        off = n * _matrix(column.filter(pa.array(fits)), size) - sums
        squares = pa.array((off * off).sum(axis=1), mask=(off.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63)
        place = pa.array(np.where(fits, np.cumsum(fits) - 1, 0), mask=~fits)
        return pa.StructArray.from_arrays(
            [squares.take(place), pa.array(list(off / n @ scaled), pa.list_(pa.float64())).take(place)],
            names=["deviation", "whitened"])

    kept = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    return vectors.withColumn("_found", transform(F.col(vector))).select(*kept, "_found.deviation", "_found.whitened")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` is from the identity: the largest absolute difference of an entry."""
    at = [F.get("whitened", F.lit(i)) for i in range(components)]
    means = whitened.agg(*(F.avg(x) for x in at)).first() if components else []
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*(F.avg((at[i] - means[i]) * (at[j] - means[j])) for i, j in pairs)).first() if pairs else []
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)
