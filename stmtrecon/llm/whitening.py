"""Whiten embeddings by covariances that hold exactly.

The covariance of two dimensions follows from three variances, since
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``.  So it is enough to sum the
squares of every dimension and of every sum of two dimensions.  Vectors are
taken as whole numbers, which makes these sums exact and the same however the
rows are split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A component ``c`` becomes ``floor(STEPS * c) + SHIFT``.
STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Larger components count as non-finite; no embedding has them.
LARGEST = 2.0**40
#: Least share of the variance that makes a direction a component.
LEAST_SHARE = 1e-12
_LONG = 2**62


@dataclass(frozen=True)
class Whitening:
    """Rows, sums and covariances of the vectors, and the directions that whiten them."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each component from its mean, exactly."""
        far = x - np.array([s // self.n for s in self.sums])
        if len(x) and (int(np.abs(far).max()) + 1) * self.n > _LONG:
            far = far.astype(object)
        return far * self.n - np.array([s % self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of each vector."""
        centred = (self.deviations(x) / self.n).astype(np.float64)
        return centred @ self.directions / np.sqrt(self.variances)


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a record batch as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(STEPS * values).astype(np.int64) + SHIFT


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors without null or non-finite components."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("embedding").isNotNull() & ~bad & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0))


def _summed(rows: DataFrame, parts: Callable[[np.ndarray], Iterable], kind: str = "decimal(38,0)") -> list:
    """Sums over all vectors of the values that ``parts`` gives for some of them.

    Each task adds up its own and sends one number for each value.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.array(list(parts(whole_numbers(batch.column("embedding")))), float if kind == "double" else object)
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(total) if kind == "double" else pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["k", "value"])

    sums = rows.select("embedding").mapInArrow(add, f"k long, value {kind}").groupBy("k").agg(F.sum("value").alias("value"))
    return [r.value if kind == "double" else int(r.value) for r in sums.orderBy("k").collect()]


def _squares(x: np.ndarray) -> Iterator[int]:
    """Sums of squares of each dimension, doubled, and of each later one added to it."""
    if 4 * len(x) * int(np.abs(x).max()) ** 2 > _LONG:
        x = x.astype(object)
    for k in range(x.shape[1]):
        pairs = x[:, k:] + x[:, k : k + 1]
        yield from (pairs * pairs).sum(axis=0)


def covariances(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """The covariance of all dimensions from sums and sums of squares of their pairs.

    ``squares`` lists, for each dimension, the sum of squares of its double and
    of its sum with each later dimension.
    """
    size = len(sums)
    at = iter(squares)
    spread = {(i, j): n * next(at) - (sums[i] + sums[j]) ** 2 for i in range(size) for j in range(i, size)}
    out = np.empty((size, size))
    for (i, j), both in spread.items():
        # A dimension's double has four times its variance.
        own = spread[i, i] // 4 + spread[j, j] // 4
        out[i, j] = out[j, i] = (both - own) / (2 * n * n)
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all of ``vectors``, which :func:`usable_vectors` gave; ``None`` without any.

    Only numbers for each pair of dimensions reach the driver.  Directions in
    which the vectors do not vary are no components.
    """
    sums = _summed(vectors, lambda x: [len(x), *x.sum(axis=0)])
    if not sums:
        return None
    n, *sums = sums
    middle = np.array([s // n for s in sums])  # taken off first, which keeps the squares small
    rest = [s % n for s in sums]
    matrix = covariances(n, rest, _summed(vectors, lambda x: _squares(x - middle)))
    variances, directions = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(matrix))
    order = order[variances[order] > LEAST_SHARE * total]
    fitted = Whitening(n, sums, variances[order], directions[:, order], total)
    if not len(order):
        return fitted

    def products(x: np.ndarray) -> np.ndarray:
        white = fitted.project(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = np.array(_summed(vectors, products, "double")) / n
    mean, second = found[: len(order)], found[len(order) :].reshape(len(order), -1)
    error = np.abs(second - np.outer(mean, mean) - np.eye(len(order))).max()
    return Whitening(n, sums, fitted.variances, fitted.directions, total, float(error))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened components of each vector, one row for each.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors
    that the fit is based on), ``deviation`` (sum over dimensions of the squared
    ``n * x - sum``, exact), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance of the result is
    from the identity at most).

    Vectors that are null or hold null or non-finite components are left out,
    as are those of another length than most.  Repeated rows and null ids count.
    Vectors that do not vary in as many directions as asked give fewer components,
    and none if all are equal.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = usable_vectors(vectors)
    model = fit_whitening(rows, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        size = len(fit.variances)
        for batch in batches:
            if not batch.num_rows or not size:
                continue
            x = whole_numbers(batch.column("embedding"))
            far = fit.deviations(x).astype(object)
            deviation = pa.array([Decimal(int(d)) for d in (far * far).sum(axis=1)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), size))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(each),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), fit.n)),
                    deviation.take(each),
                    pa.array(fit.project(x).ravel()),
                    pa.array(np.tile(fit.variances / fit.total, len(x))),
                    pa.array(np.full(len(each), fit.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(apply, schema)
