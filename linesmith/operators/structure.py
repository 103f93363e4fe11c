"""How rows of numbers lie: the directions in which they vary most, and groups around moving centers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distances are computed for about this many pairs of row and center at a time.
PAIRS = 1 << 20


def usual_rows(rows: DataFrame, width: int, limit: float = 1000.0) -> DataFrame:
    """Rows with exactly ``width`` features, each from ``-limit`` to ``limit``."""
    return rows.where((F.size("features") == width) & F.forall("features", lambda x: F.abs(x) <= limit))


@dataclass
class Components:
    """Means of the features, and one row per direction of ``directions``, by falling ``variances``."""

    means: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def table(self, spark: SparkSession) -> DataFrame:
        """``component, feature, weight, variance, share, mean``: all that :func:`read_components` needs."""
        total = self.variances.sum()
        rows = [
            (c + 1, f"feature{f + 1}", float(weight), float(variance), float(variance / total) if total else None, float(self.means[f]))
            for c, (direction, variance) in enumerate(zip(self.directions, self.variances))
            for f, weight in enumerate(direction)
        ]
        return spark.createDataFrame(rows, "component int, feature string, weight double, variance double, share double, mean double")


def read_components(table: DataFrame) -> Components:
    """The figures that :meth:`Components.table` holds."""
    rows = {(r["component"], int(r["feature"].removeprefix("feature"))): r for r in table.collect()}
    width = max((c for c, _ in rows), default=0)
    grid = [[rows[c, f] for f in range(1, width + 1)] for c in range(1, width + 1)]
    weights = np.array([[r["weight"] for r in line] for line in grid]).reshape(width, width)
    return Components(np.array([r["mean"] for r in grid[0]] if grid else []), weights, np.array([line[0]["variance"] for line in grid]))


def principal_components(rows: DataFrame, width: int) -> Components:
    """The directions of largest variance of rows with ``width`` features, each at right angles to those before.

    One pass merges all covariances; only they reach the driver.  The largest weight of a direction is positive.  Without rows
    there are no components.
    """
    at = [F.get("features", F.lit(i)) for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    figures = rows.agg(*(F.avg(x) for x in at), *(F.covar_pop(at[i], at[j]) for i, j in pairs)).first()
    if figures[0] is None:
        return Components(np.empty(0), np.empty((0, width)), np.empty(0))
    covariance = np.empty((width, width))
    for (i, j), value in zip(pairs, figures[width:]):
        covariance[i, j] = covariance[j, i] = value
    variances, vectors = np.linalg.eigh(covariance)
    directions = vectors.T[::-1]
    largest = directions[np.arange(width), np.abs(directions).argmax(axis=1)]
    return Components(np.array(figures[:width]), directions * np.sign(largest)[:, None], np.maximum(variances[::-1], 0.0))


def reduce_rows(rows: DataFrame, components: Components, k: int = 2) -> DataFrame:
    """``rows`` without ``features``, with their coordinates ``component1`` to ``componentK`` instead."""
    out = []
    for c, direction in enumerate(components.directions[:k], 1):
        terms = ((F.get("features", F.lit(i)) - float(m)) * float(w) for i, (m, w) in enumerate(zip(components.means, direction)))
        out.append(sum(terms, F.lit(0.0)).alias(f"component{c}"))
    return rows.select(*(c for c in rows.columns if c != "features"), *out)


def _nearest(features: pa.Array, centers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows' values and the index of each row's nearest center, the first of equally near ones, in slices."""
    values = np.asarray(features.flatten(), dtype=float).reshape(len(features), centers.shape[1])
    step = max(PAIRS // len(centers), 1)
    for done in range(0, len(values), step):
        part = values[done : done + step]
        yield part, ((part[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)


def k_means(rows: DataFrame, centers: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The ``centers`` after ``rounds`` moves, each to the mean of the rows nearest to it; one without rows stays.

    Rows hold as many ``features`` as a center; equally near centers are taken in order.  A task sends one row of sums per
    center, so a round moves little data whatever the number of rows.  The centers are few and stay with the driver.
    """
    for _ in range(rounds if len(centers) else 0):

        def sums(batches, centers=centers):
            n, total = np.zeros(len(centers), np.int64), np.zeros(centers.shape)
            for batch in batches:
                for values, nearest in _nearest(batch.column(0), centers):
                    n += np.bincount(nearest, minlength=len(centers))
                    np.add.at(total, nearest, values)
            for c in np.flatnonzero(n):
                yield pa.RecordBatch.from_pydict({"center": [int(c)], "n": [int(n[c])], "total": [total[c].tolist()]})

        parts = rows.select("features").mapInArrow(sums, "center long, n long, total array<double>")
        totals = [F.sum(F.get("total", F.lit(i))) for i in range(centers.shape[1])]
        moved = centers.copy()
        for center, n, *total in parts.groupBy("center").agg(F.sum("n"), *totals).collect():
            moved[center] = np.array(total) / n
        if np.array_equal(moved, centers):
            break
        centers = moved
    return centers


def assign_clusters(rows: DataFrame, centers: np.ndarray, names: list[int], key: str = "row_id") -> DataFrame:
    """``key, cluster``: for each row the name of its nearest center; equally near ones are taken in order."""
    keys = rows.select(key, F.lit(0).cast("long").alias("cluster"), "features")

    def assign(batches):
        for batch in batches:
            nearest = [i for _, part in _nearest(batch.column(1), centers) for i in part]
            clusters = pa.array([names[i] for i in nearest], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), clusters], names=[key, "cluster"])

    if not names:
        return keys.drop("features").limit(0)
    return rows.select(key, "features").mapInArrow(assign, keys.drop("features").schema)
