"""Result tables of streaming jobs: every micro-batch writes the rows that it changed.

A batch has a folder of its own, which a replay after a crash replaces, so no row is lost or
counted twice.  The totals themselves are kept in the stream's state; a table only tells their latest values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write what a micro-batch changed; the same batch written again replaces itself."""
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str, upto: int | None = None) -> DataFrame:
    """The rows of all batches (up to one) with their ``batch``; none before the first batch."""
    schema = f"{schema}, batch bigint"
    try:
        rows = spark.read.schema(schema).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows if upto is None else rows.where(F.col("batch") <= upto)


def read_latest(spark: SparkSession, table: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one written last."""
    rows = read_batches(spark, table, schema)
    others = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_latest"))
    return latest.select(*keys, "_latest.*")
