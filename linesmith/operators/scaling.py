"""Figures that describe each feature, and jobs on rows that use them: scaling and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions.fields import feature_name, parse_number
from linesmith.functions.vectors import standardize as standardized
from linesmith.operators.ranks import values_at_ranks
from linesmith.sources.means import by_position
from linesmith.sources.vectors import lenient_parts, unpivot_cells

#: Values are summed in units of 2 to the power of a multiple of this, since squares of large doubles overflow.
UNIT_BITS = 256


def _finite(value: str) -> Column:
    return F.abs(value) < float("inf")


def _power(units: Column) -> Column:
    return F.pow(F.lit(2.0), units * UNIT_BITS)


def feature_scales(cells: DataFrame) -> DataFrame:
    """``feature, mean, deviation`` (population) over the cells that are numbers, in one pass.

    Moments are merged per feature and size of value, so neither very large nor very small cells lose
    precision.  A feature with an infinite or NaN cell has NaN for both; one whose cells are all equal has deviation 0.
    """
    values = cells.select("feature", parse_number("cell").alias("value")).where(F.col("value").isNotNull())
    size = F.floor(F.log2(F.greatest(F.abs("value"), F.lit(2.0**-1000))) / UNIT_BITS)
    values = values.withColumn("unit", F.when(_finite("value"), size))
    scaled = F.col("value") / _power(F.col("unit"))
    moments = values.groupBy("feature", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.avg(scaled).alias("mean"), F.var_pop(scaled).alias("variance"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    # A feature has fewer than ten units, so the rest works on a handful of rows.
    feature = Window.partitionBy("feature")
    part = _power(F.col("unit") - F.max("unit").over(feature))
    moments = moments.select("feature", "n", "unit", "low", "high", (F.col("mean") * part).alias("mean"), (F.col("variance") * part * part).alias("variance"))
    moments = moments.withColumn("centre", F.sum(F.col("n") * F.col("mean")).over(feature) / F.sum("n").over(feature))
    gap = F.col("mean") - F.col("centre")
    merged = moments.groupBy("feature").agg(
        F.max("unit").alias("unit"), F.first("centre").alias("centre"), F.min("low").alias("low"), F.max("high").alias("high"),
        (F.sum(F.col("n") * (F.col("variance") + gap * gap)) / F.sum("n")).alias("variance"), F.bool_or(F.col("unit").isNull()).alias("broken"),
    )
    nan, equal = F.lit(float("nan")), F.col("low") == F.col("high")
    mean = F.when(F.col("broken"), nan).when(equal, F.col("low")).otherwise(F.col("centre") * _power(F.col("unit")))
    deviation = F.when(F.col("broken"), nan).when(equal, F.lit(0.0)).otherwise(F.sqrt("variance") * _power(F.col("unit")))
    return merged.select("feature", mean.alias("mean"), deviation.alias("deviation"))


def standardize(rows: DataFrame, scales: DataFrame, features: str = "features") -> DataFrame:
    """Rows with each value as ``(value - mean) / deviation`` of its feature in ``scales``.

    A feature without deviation becomes 0, one with NaN figures NaN, and one that ``scales`` does not list stays.
    """
    figures = rows.withColumn("_scales", by_position(scales, ["mean", "deviation"], rows, features))
    return figures.withColumn(features, standardized(features, F.col("_scales"))).drop("_scales")


def usual_ranges(cells: DataFrame, reach: float = 3.0) -> DataFrame:
    """``feature, low, high``: from the exact quartiles of the finite cells, ``reach`` times their distance outwards."""
    values = cells.select("feature", parse_number("cell").alias("value")).where(_finite("value"))
    q1, q3 = F.col("at")[0], F.col("at")[1]
    margin = (q3 - q1) * reach
    return values_at_ranks(values, [(1, 4), (3, 4)]).select("feature", (q1 - margin).alias("low"), (q3 + margin).alias("high"))


def feature_outliers(lines: DataFrame, line: str = "line", reach: float = 3.0) -> DataFrame:
    """The columns of ``lines`` but ``line``, with ``feature, value, low, high``: a row per cell outside its feature's usual range.

    Infinite and NaN cells are always outside; a feature without finite cells has no range, so ``low`` and ``high`` are NULL.
    """
    ranges = usual_ranges(unpivot_cells(lines.select(line), line=line), reach)
    values = lines.withColumn("_values", lenient_parts(F.col(line))[2])
    values = values.withColumn("_ranges", by_position(ranges, ["low", "high"], values, "_values"))
    both = F.zip_with("_values", F.slice("_ranges", F.lit(1), F.size("_values")), lambda x, r: F.struct(x.alias("x"), r.alias("r")))

    def cell(both: Column, i: Column) -> Column:
        x, low, high = both["x"], both["r"]["low"], both["r"]["high"]
        return F.struct(feature_name(i + 1).alias("feature"), x.alias("value"), low.alias("low"), high.alias("high"))

    def outside(c: Column) -> Column:
        strange = F.isnan(c["value"]) | (F.abs(c["value"]) == float("inf"))
        return c["value"].isNotNull() & (strange | F.coalesce((c["value"] < c["low"]) | (c["value"] > c["high"]), F.lit(False)))

    keep = [c for c in lines.columns if c != line]
    return values.select(*keep, F.inline(F.filter(F.transform(both, cell), outside)))
