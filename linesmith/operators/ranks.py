"""Exact values at given ranks of every group, found without gathering a group in one task.

Equal values are counted first.  The distinct ones are then sorted by a range-partitioned sort,
so a group may lie in several partitions.  From what each partition holds of a group follows where a rank lies, and
only that partition's share is looked through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.session import reliable_checkpoint


def values_at_ranks(values: DataFrame, parts: Sequence[tuple[int, int]], group: str = "feature", value: str = "value") -> DataFrame:
    """``group, at``: the value at rank ``ceil(m * a / b)`` of a group's ``m`` rows, for each (a, b) of ``parts``.

    ``at`` is an array in the order of ``parts``.  Ranks count from 1 in ascending order; NULL values take no
    part, and NaN is the largest.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    placed = reliable_checkpoint(counted.orderBy(group, value).withColumn("part", F.spark_partition_id()))

    shares = placed.groupBy(group, "part").agg(F.sum("n").alias("held"))
    # One row per group and partition reaches this window.
    everything = Window.partitionBy(group)
    upto = everything.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    shares = shares.select(group, "part", "held", F.sum("held").over(upto).alias("upto"), F.sum("held").over(everything).alias("m"))
    ranks = F.array(*[F.struct(F.lit(i).alias("i"), F.expr(f"(m * {a} + {b} - 1) div {b}").alias("rank")) for i, (a, b) in enumerate(parts)])
    wanted = shares.select("*", F.inline(ranks)).where("rank <= upto and rank > upto - held")
    wanted = wanted.select(group, "part", "i", (F.col("rank") - (F.col("upto") - F.col("held"))).alias("rank"))

    running = F.sum("n").over(Window.partitionBy(group, "part", "i").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    found = placed.join(wanted, [group, "part"]).withColumn("running", running)
    found = found.where("rank <= running and rank > running - n").groupBy(group)
    return found.agg(F.transform(F.sort_array(F.collect_list(F.struct("i", value))), lambda x: x[value]).alias("at"))
