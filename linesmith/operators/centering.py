"""Feature means and mean-centering of labelled vectors.

Means are per feature *position* (``feature1``, ``feature2``, ...), and rows may be
ragged, so every feature has its own denominator.  ``avg`` ships partial sums
and counts from each task, so the shuffle carries one row per feature per task.

Centering looks each value's mean up by its position in an array, which is as long
as a row and part of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions.fields import parse_number, prefix_before_null
from linesmith.functions.vectors import center_drop_missing, center_keep_missing
from linesmith.sources.means import by_position
from linesmith.sources.vectors import strict_parts, unpivot_cells


def feature_means(cells: DataFrame) -> DataFrame:
    """``feature, mean`` over the cells that are numbers (others are skipped).

    ``cells`` comes from :func:`linesmith.sources.vectors.unpivot_cells`.
    """
    values = cells.select("feature", parse_number(F.col("cell"), lenient=True).alias("value"))
    return values.where(F.col("value").isNotNull()).groupBy("feature").agg(F.avg("value").alias("mean"))


def feature_means_strict(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """``feature, mean`` where any cell that is not a number fails the job.

    Fields are split without quoting, trailing empty fields dropped.
    """
    cells = unpivot_cells(lines, sep, quoted=False, line=line)
    value = parse_number(F.col("cell"), lenient=False)
    checked = F.coalesce(value, F.raise_error(F.concat(F.lit("not a number: "), F.col("cell"))))
    return cells.groupBy("feature").agg(F.avg(checked).alias("mean"))


def feature_coverage(cells: DataFrame) -> DataFrame:
    """``feature, good, bad, min_value, max_value, mean`` per feature position."""
    v = parse_number(F.col("cell"), lenient=True)
    values = cells.select("feature", v.alias("value"))
    return values.groupBy("feature").agg(
        F.count("value").alias("good"),
        F.count_if(F.col("value").isNull()).alias("bad"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean"),
    )


def feature_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``feature, n, p50, p90``: approximate median and 90th percentile of good cells.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``1 / accuracy`` of the count.
    """
    v = parse_number(F.col("cell"), lenient=True)
    values = cells.select("feature", v.alias("value")).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "feature", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def features_without_mean(cells: DataFrame, means: DataFrame) -> DataFrame:
    """``feature, n``: how many cells have a feature that ``means`` does not list.

    Cells are counted per feature first, so the anti-join sees one row per
    feature on each side.
    """
    per_feature = cells.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    return per_feature.join(means.select("feature"), "feature", "left_anti")


def center(rows: DataFrame, means: DataFrame, drop_missing: bool, features: str = "features") -> DataFrame:
    """Subtract each feature's mean from the rows' ``features``.

    With ``drop_missing`` a value whose feature has no mean is omitted (later
    values shift left); otherwise it passes unchanged.
    """
    fn = center_drop_missing if drop_missing else center_keep_missing
    # Lambdas take no subqueries, so the figures are a column of their own first.
    figures = rows.withColumn("_means", by_position(means, ["mean"], rows, features))
    return figures.withColumn(features, fn(features, F.col("_means"))).drop("_means")


def strict_prefix_rows(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Rows under the strict rule, features cut before the first bad cell.

    A line of only separators counts as empty: label ``""``, no features.
    """
    label, values = strict_parts(F.col(line), sep)
    return lines.withColumn("label", label).withColumn("features", prefix_before_null(values))


def mean_center(
    lines: DataFrame,
    position: list[str],
    means: DataFrame | None = None,
    lenient: bool = False,
    sep: str = ",",
    line: str = "line",
) -> DataFrame:
    """Raw CSV lines to centered rows in input order: ``seq, label, features``.

    ``position`` names the columns that give each line's place in its source
    (for example file and byte offset).  Without ``means`` the means are computed
    from the same lines.  Strict: plain fields cut before a bad cell, values
    without a mean omitted, a bad cell in the means pass fails the job.
    Lenient: quoted CSV read without trimming, rows with a bad number and empty
    lines dropped, values without a mean kept.
    """
    from linesmith.operators.ordering import restore_input_order
    from linesmith.sources.vectors import load_vectors_lenient

    if lenient:
        means = means if means is not None else feature_means(unpivot_cells(lines, sep, line=line))
        rows = load_vectors_lenient(lines, sep, min_features=0, strip=False, line=line)
    else:
        means = means if means is not None else feature_means_strict(lines, sep, line)
        rows = strict_prefix_rows(lines, sep, line)
    centered = center(rows.select(*position, "label", "features"), means, drop_missing=not lenient)
    return restore_input_order(centered, position, "seq").select("seq", "label", "features")
