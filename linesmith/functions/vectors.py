"""Column expressions over feature arrays: distances and centering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.text import _col


def as_array(point: Sequence[float] | Column) -> Column:
    """A query point as an ARRAY<DOUBLE> column (a literal for Python sequences)."""
    if isinstance(point, Column):
        return point
    return F.array(*[F.lit(float(x)) for x in point]).cast("array<double>")


def prefix_distance(features: Column | str, point: Sequence[float] | Column) -> Column:
    """Euclidean distance over the first min(len(features), len(point)) coordinates.

    Extra coordinates on either side are ignored, which is how a row of another
    width is compared with the query.
    """
    v = _col(features)
    q = as_array(point)
    diffs = F.zip_with(
        F.slice(v, 1, F.size(q)), F.slice(q, 1, F.size(v)), lambda a, b: (a - b) * (a - b)
    )
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))


def bounded_prefix_distance(features: Column | str, point: Column | str, width: int) -> Column:
    """:func:`prefix_distance` between two array columns when ``point`` has at
    most ``width`` coordinates, as plain arithmetic.

    Each coordinate is one guarded term, so the expression needs no lambda and
    compiles into whole-stage generated code.
    """
    v, q = _col(features), _col(point)
    nv, nq = F.size(v), F.size(q)
    total = F.lit(0.0)
    for i in range(width):
        diff = v.getItem(i) - q.getItem(i)
        total = total + F.when((nv > i) & (nq > i), diff * diff).otherwise(F.lit(0.0))
    return F.sqrt(total)


def full_distance(features: Column | str, point: Column | str) -> Column:
    """Euclidean distance between two arrays of the same width."""
    diffs = F.zip_with(_col(features), _col(point), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))


def _with_figures(features: Column | str, figures: Column, combine) -> Column:
    """``combine(value, figure)`` for each value and the figure at its position, NULL beyond the last one."""
    v = _col(features)
    return F.zip_with(v, F.slice(figures, F.lit(1), F.size(v)), combine)


def center_keep_missing(features: Column | str, means: Column) -> Column:
    """Subtract the ``mean`` at the same position of ``means``; values without one stay."""
    return _with_figures(features, means, lambda x, m: x - F.coalesce(m["mean"], F.lit(0.0)))


def center_drop_missing(features: Column | str, means: Column) -> Column:
    """Subtract means and omit values without a mean, so later values shift left."""
    return F.array_compact(_with_figures(features, means, lambda x, m: x - m["mean"]))


def standardize(features: Column | str, scales: Column) -> Column:
    """Subtract each value's ``mean`` and divide by its ``deviation``; 0 where there is no deviation.

    A value without figures stays.
    """

    def scaled(x: Column, s: Column) -> Column:
        # A quarter of everything keeps differences of the largest doubles finite.
        part = F.when(s["deviation"] > 1, F.lit(0.25)).otherwise(F.lit(1.0))
        value = (x * part - s["mean"] * part) / (s["deviation"] * part)
        return F.when(s.isNull(), x).when(s["deviation"] == 0, F.lit(0.0)).otherwise(value)

    return _with_figures(features, scales, scaled)
