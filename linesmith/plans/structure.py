"""Reports on how the rows of ``vector_lines`` lie, whatever their labels.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import structure as S
from linesmith.operators.dedupe import keep_first
from linesmith.session import reliable_checkpoint
from linesmith.sources import vectors as V
from linesmith.sources.tables import VECTOR_LINES, cleaned, query_points, read_table

#: Only rows with this many features are compared.
WIDTH = 5


def usual_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``row_id, features`` of every record that takes part, read once."""
    once = keep_first(read_table(spark, tables_dir, VECTOR_LINES), ["row_id"], ["ingested_at", "file_path", "byte_offset"])
    return reliable_checkpoint(S.usual_rows(V.load_vectors_lenient(cleaned(once)), WIDTH).select("row_id", "features"))


def principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``component, feature, weight, variance, share``: the directions in which the rows vary most."""
    return S.principal_components(usual_rows(spark, tables_dir), WIDTH).table(spark).drop("mean")


def clustered(spark: SparkSession, tables_dir: str, rounds: int = 20) -> tuple[DataFrame, np.ndarray, list[int]]:
    """``row_id, cluster`` of every row, the final centers and their names: the query points they started from."""
    starts = query_points(spark, tables_dir).where((F.size("coords") == WIDTH) & F.forall("coords", lambda x: x.isNotNull()))
    starts = starts.orderBy("query_id").collect()
    rows, names = usual_rows(spark, tables_dir), [r["query_id"] for r in starts]
    centers = S.k_means(rows, np.array([r["coords"] for r in starts], dtype=float).reshape(-1, WIDTH), rounds)
    return S.assign_clusters(rows, centers, names), centers, names


def cluster_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cluster, feature, center, n``: groups of similar rows, each around the mean that its starting point moved to."""
    rows, centers, names = clustered(spark, tables_dir)
    cells = [(name, f"feature{f}", float(x)) for name, center in zip(names, centers) for f, x in enumerate(center, 1)]
    table = spark.createDataFrame(cells, "cluster long, feature string, center double")
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return table.join(sizes, "cluster", "left").select("cluster", "feature", "center", F.coalesce("n", F.lit(0)).alias("n"))
