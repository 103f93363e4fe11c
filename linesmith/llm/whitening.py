"""Whitening of whole-number vectors by exact covariances.

``var(a + b) = var(a) + var(b) + 2 cov(a, b)``, so variances alone give every covariance.
Spark sums the squared centred values of every dimension and of the sum of every two
dimensions.  All of that is whole-number arithmetic: values are centred on the whole number
nearest their mean, and what is left of the mean is taken out of the sums exactly.  Only the
finished covariances, a matrix as wide as the vectors, are rounded to doubles and taken apart
into principal components.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Totals are added up in two halves, since squares of 64-bit values exceed Spark's longest decimal.
HALF = 64
#: Components with less than this part of the largest variance hold nothing but rounding errors.
LEAST_VARIANCE = 1e-12
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Sums over the fitted rows, and the principal components as columns, by falling variance."""

    rows: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _usable(vectors: DataFrame, column: str, width: int) -> Column:
    whole = F.forall(column, lambda x: x.isNotNull())
    return F.coalesce((F.size(column) == width) & whole, F.lit(False))


def _matrices(batch: pa.RecordBatch, width: int):
    """The vectors in a batch's last column, a bounded number of rows at a time."""
    for done in range(0, batch.num_rows, ROWS):
        part = batch.slice(done, ROWS)
        yield part, part.column(part.num_columns - 1).flatten().to_numpy().reshape(-1, width)


def _exact(values: np.ndarray, reach: int) -> np.ndarray:
    """``values`` as Python numbers where results up to ``reach`` exceed 64 bits."""
    return values if reach < 2**63 else values.astype(object)


def _reach(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _totals(vectors: DataFrame, column: str, width: int, measure) -> dict[tuple[int, int], int]:
    """The sums over all vectors of what ``measure`` returns for a matrix: an upper triangle of totals."""
    upper = np.triu_indices(width)

    def partial(batches):
        total = np.zeros(len(upper[0]), object)
        for batch in batches:
            for _, matrix in _matrices(batch, width):
                total = total + measure(matrix)[upper].astype(object)
        high = [Decimal(int(t) >> HALF) for t in total]
        low = [Decimal(int(t) & (2**HALF - 1)) for t in total]
        kind = pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(high, kind), pa.array(low, kind)],
            names=["a", "b", "high", "low"],
        )

    parts = vectors.select(column).mapInArrow(partial, "a int, b int, high decimal(38,0), low decimal(38,0)")
    rows = parts.groupBy("a", "b").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    return {(r.a, r.b): (int(r.high) << HALF) + int(r.low) for r in rows}


def _pair_squares(centre: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Squares of every centred dimension (diagonal) and of the sum of every two, added up over the rows."""
    reach = _reach(matrix) + _reach(centre)
    centred = _exact(matrix, reach) - centre
    centred = _exact(centred, 4 * _reach(centred) ** 2 * len(matrix))
    out = np.zeros((len(centre), len(centre)), centred.dtype)
    for a in range(len(centre)):
        sums = centred[:, a:] + centred[:, a : a + 1]
        sums[:, 0] = centred[:, a]
        out[a, a:] = (sums * sums).sum(0)
    return out


def fit_whitening(vectors: DataFrame, column: str = "components", most: int = 32) -> Whitening:
    """The ``most`` strongest principal components of the vectors in ``column`` (array<long>).

    Null vectors and vectors with a null entry take no part, nor do those of another width than the
    most common one (the wider of two equally common ones).  Directions without variance are no components, so a table
    of equal rows has none; nor has an empty one.
    """
    held = vectors.where(F.size(column) > 0)
    held = held.where(F.forall(column, lambda x: x.isNotNull()))
    widths = held.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    width, n = widths["width"], widths["count"]
    held = vectors.where(_usable(vectors, column, width))

    def sums(matrix: np.ndarray) -> np.ndarray:
        return np.diag(_exact(matrix, _reach(matrix) * len(matrix)).sum(0))

    found = _totals(held, column, width, sums)
    totals = [found[i, i] for i in range(width)]
    nearest = [(2 * s + n) // (2 * n) for s in totals]
    centre = np.array(nearest, np.int64)
    squares = _totals(held, column, width, lambda matrix: _pair_squares(centre, matrix))

    # What the nearest whole numbers left of the sums, and from it n * n times every variance.
    rest = [s - n * c for s, c in zip(totals, nearest)]
    alone = [n * squares[i, i] - rest[i] ** 2 for i in range(width)]
    covariance = np.zeros((width, width))
    for a in range(width):
        covariance[a, a] = alone[a] / n**2
        for b in range(a + 1, width):
            both = n * squares[a, b] - (rest[a] + rest[b]) ** 2
            covariance[a, b] = covariance[b, a] = (both - alone[a] - alone[b]) / (2 * n**2)
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    real = int((variances > LEAST_VARIANCE * max(variances[0], 0)).sum())
    kept = min(most, real)
    explained = variances / sum(alone) * n**2 if real else variances
    return Whitening(n, tuple(totals), components[:, :kept].copy(), variances[:kept].copy(), explained[:kept].copy())


def _whitened(model: Whitening, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's whitened components, and its exact squared distance from the mean times n * n."""
    reach = (_reach(matrix) + max(abs(s) for s in model.sums) // model.rows + 1) * model.rows
    exact = reach**2 * len(model.sums) < 2**63
    sums = np.array(model.sums, np.int64 if exact else object)
    deviations = _exact(matrix, 0 if exact else 2**63) * model.rows - sums
    centred = (deviations / model.rows).astype(float)
    return centred @ model.components / np.sqrt(model.variances), (deviations * deviations).sum(1)


def whiten(vectors: DataFrame, model: Whitening, keep: list[str], column: str = "components") -> DataFrame:
    """``keep`` with (component, whitened, deviation, explained): a row per fitted vector and component.

    ``deviation`` is the exact sum over the dimensions of ``(n * x - sum)**2``, null beyond 38 digits.  Vectors that the fit leaves
    out have no rows.
    """
    k = len(model.variances)
    fields = vectors.select(*keep).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields])
    schema += ", component int, whitened double, deviation decimal(38,0), explained double"
    names = [*keep, "component", "whitened", "deviation", "explained"]
    kind = pa.decimal128(38, 0)

    def project(batches):
        for batch in batches:
            for part, matrix in _matrices(batch, len(model.sums)):
                values, deviations = _whitened(model, matrix)
                rows = pa.array(np.repeat(np.arange(len(matrix)), k))
                exact = pa.array([Decimal(int(d)) if d < 10**38 else None for d in deviations], kind)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).take(rows) for i in range(len(keep))]
                    + [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(matrix))), pa.array(values.ravel())]
                    + [exact.take(rows), pa.array(np.tile(model.explained, len(matrix)))],
                    names=names,
                )

    used = vectors.where(_usable(vectors, column, len(model.sums)) & F.lit(k > 0))
    return used.select(*keep, column).mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "components") -> float:
    """How far the covariances of the whitened vectors are from those of independent unit components, at most."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(batches):
        # A constant first column adds up the components themselves.
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            for _, matrix in _matrices(batch, len(model.sums)):
                values = np.column_stack([np.ones(len(matrix)), _whitened(model, matrix)[0]])
                total += values.T @ values
        a, b = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (a, b, total)], names=["a", "b", "total"])

    used = vectors.where(_usable(vectors, column, len(model.sums))).select(column)
    parts = used.mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    total = np.zeros((k + 1, k + 1))
    for row in parts.collect():
        total[row.a, row.b] = row.total / model.rows
    means = total[0, 1:]
    return float(np.abs(total[1:, 1:] - np.outer(means, means) - np.eye(k)).max())
